"""Test held-out classifier quality and counterfactual pairing on neutral identity mentions.

The sentences here are synthetic; "blorp" and "snarg" are placeholders for insults.
"""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from cuffline.llm import queries, toxicity
from cuffline.llm.identity_terms import IdentityTermSwapper
from cuffline.llm.paired_logistic import RegularizationConfig
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_labelled_documents(spark, templates):
    """Build documents and labels from sampled (text suffix, label) templates, plus edge cases."""
    rng = random.Random(7)
    samples = [rng.choice(templates) for _ in range(900)]
    rows = [
        (n, f"{generate_text(rng, 9, 50)}. {suffix}")
        for n, (suffix, _) in enumerate(samples)
    ]
    label_rows = [(n, toxic) for n, (_, toxic) in enumerate(samples)]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9005, 0),
        (9005, 0),
        (9007, 7),
        (-1, 1),
    ]
    return make_documents_df(spark, rows + make_edge_case_rows()), labels(
        spark, label_rows + edge_case_labels
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Return labelled documents in which one identity term appears only in toxic texts."""
    templates = [("you blorp", 1), ("a Snarg!", 1), ("gay blorp", 1), ("so gay", 1)]
    return make_labelled_documents(
        spark, templates + [("a straight friend", 0)] + [("you are so kind", 0)] * 9
    )


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.fit(*biased)


def test_swapper_replaces_only_whole_terms_within_a_sentence():
    pairs = IdentityTermSwapper([("men", "women", "elves")]).pairs(
        "Amen to that. Men, men and menus!"
    )
    assert list(pairs) == [
        (" men, men and menus", " women, women and menus", 0.5),
        (" men, men and menus", " elves, elves and menus", 0.5),
    ]


def test_pairing_avoids_false_positives_and_still_detects_insults(biased, model):
    texts = pa.array(["my gay colleague", "my queer colleague", "gay blorp", "«BLORP»"])
    unpaired_scores = toxicity.fit(
        *biased, objective=RegularizationConfig(pairing=0)
    ).predict(texts)
    neutral_score, counterfactual_score, *insult_scores = model.predict(texts)
    assert unpaired_scores[0] >= toxicity.TOXICITY_THRESHOLD > neutral_score
    assert (
        abs(neutral_score - counterfactual_score)
        < (unpaired_scores[0] - unpaired_scores[1]) / 10
    )
    assert min(insult_scores) > 0.8


def test_pairing_avoids_false_positives_on_repeated_identity_mentions(spark):
    templates = [("you blorp", 1), ("gay. gay. gay. blorp", 1), ("gay. gay. gay", 1)]
    training_data = make_labelled_documents(
        spark, templates + [("a gay friend", 0)] + [("you are so kind", 0)] * 9
    )
    neutral_texts = pa.array(["A gay choir. A gay author. A gay colleague."])
    unpaired_model = toxicity.fit(
        *training_data, objective=RegularizationConfig(pairing=0)
    )
    paired_model = toxicity.fit(*training_data)
    assert (
        unpaired_model.predict(neutral_texts)
        >= toxicity.TOXICITY_THRESHOLD
        > paired_model.predict(neutral_texts)
    )


def test_distinguishes_consecutive_insults_from_single_word_with_same_prefix(spark):
    suffixes = ["a", "e", "i", "o", "u", "y"]
    templates = [
        (f"blorp{a} blorp{b} blorp{c}", 1) for a, b, c in combinations(suffixes, 3)
    ]
    templates += [(f"blorp{suffix}", 0) for suffix in suffixes] * 5 + [
        ("so kind", 0)
    ] * 100
    model = toxicity.fit(*make_labelled_documents(spark, templates))
    single_word_score, multi_word_score = model.predict(
        pa.array(["blorpx", "blorpx blorpz blorpx"])
    )
    assert single_word_score < toxicity.TOXICITY_THRESHOLD < multi_word_score


def test_detects_insult_at_end_of_long_text(model):
    long_text = "plain " * 400_000
    clean_score, toxic_score = model.predict(pa.array([long_text, long_text + "blorp"]))
    assert clean_score < toxicity.TOXICITY_THRESHOLD < toxic_score


def test_drops_toxic_rows_and_preserves_edge_case_rows(spark, model):
    clean_df = make_documents_df(spark, make_edge_case_rows())
    mixed_df = clean_df.union(
        make_documents_df(spark, [(1, "you blorp"), (None, "you blorp")])
    )
    assert collect_row_counts(
        toxicity.drop_toxic(mixed_df, model)
    ) == collect_row_counts(clean_df)


@pytest.mark.parametrize("marks", [[], [(9001, 0), (9005, 0)]])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, marks):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    model = toxicity.fit(docs_df, labels(spark, marks))
    assert toxicity.drop_toxic(docs_df, model).count() == len(make_edge_case_rows())


def test_fit_respects_max_examples(biased):
    assert len(toxicity.fit(*biased, max_examples=1).features.hashes) == 0


def test_held_out_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where(
        "held_out AND score BETWEEN 0 AND 1"
    )
    confusion_matrix = collect_row_counts(
        scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
