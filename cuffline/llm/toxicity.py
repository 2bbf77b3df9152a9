"""A toxicity classifier with counterfactual regularization to reduce identity term bias.

The model is linear in binary word and word-prefix features, so a few toxic words carry the same
weight in a long text as in a short one. Repeated occurrences are separate features, which
distinguishes repeated insults from a harmless word that happens to share their prefix.

Labeled sentences that mention an identity group are paired with copies that mention another, and
training penalizes any score difference within a pair. This prevents a neutral mention from being
flagged just because that group is often attacked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    make_valid_utf8,
    size,
    xxhash64,
)

from cuffline.llm import arrays, columns, paired_logistic, units
from cuffline.llm.identity_terms import IdentityTermSwapper
from cuffline.llm.paired_logistic import RegularizationConfig, WeightedSparseMatrix
from cuffline.storage import spooled

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
MAX_FEATURES = 4096

_STEM_BYTES = range(4, 9)
# Each feature has a minimum occurrence count, identified by the low bits of its hash.
_OCCURRENCE_THRESHOLDS = (1, 2, 3)
_LEVEL_BITS = 2
# The information gain, in nats, that the best of many irrelevant features may reach by chance.
_MIN_INFORMATION_GAIN = 15.0
_MIN_ODDS_RATIO = 3
_FILTER_BITS = 20
_PAIR_BATCH_CHARS = 1 << 20
# With no labeled rows, every text scores about 0.01.
_UNTRAINED_INTERCEPT = -4.6
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], "u1"
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_FEATURE_DELTA_SCHEMA = pa.schema(
    {
        "columns": pa.list_(pa.int64()),
        "values": pa.list_(pa.int64()),
        "weight": pa.float64(),
    }
)


class FeatureVocabulary:
    """A fixed set of features, indexed in hash order."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes)

    def present(self, texts: pa.Array, times: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (row, feature) indices, with token counts scaled by `times`."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.hashes >> (64 - _FILTER_BITS)] = True
        pairs = [np.empty(0, np.int64)]
        for rows, hashes in _iter_token_hashes(texts):
            candidates = np.flatnonzero(
                prefilter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            rows, hashes = _deduplicate_features(
                rows[candidates], hashes[candidates], times
            )
            feature_ids = np.searchsorted(self.hashes[:-1], hashes)
            pairs.append((rows << 32 | feature_ids)[self.hashes[feature_ids] == hashes])
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


@dataclass(frozen=True)
class ToxicityModel:
    features: FeatureVocabulary
    coefficients: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        rows, feature_ids = self.features.present(texts)
        coefficient_sums = np.bincount(rows, self.coefficients[feature_ids], len(texts))
        return paired_logistic.sigmoid(coefficient_sums + self.intercept)

    def score(self) -> Column:
        """Score the full `text` from 0 to 1. Null or empty text gets the intercept-only score."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(texts))

        return toxicity(_valid_text())


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    objective: RegularizationConfig = RegularizationConfig(),
    swapper: IdentityTermSwapper = IdentityTermSwapper(),
) -> ToxicityModel:
    """Train on `docs` joined by `doc_id` to the rows of `labels` where `toxic` is 0 or 1.

    At most `max_examples` labeled ids are sampled by hash. Spark counts their features and selects
    the top `max_features` by information gain. Only these are passed to the optimizer, which
    regularizes weaker features more strongly. Null ids and labels are skipped. Duplicate texts count
    once, and are toxic if any of their labels is. Other columns are ignored. With no training data,
    the model scores every text as non-toxic.
    """
    valid_labels = labels.where(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    sampled_labels = (
        valid_labels.groupBy(columns.doc_id())
        .agg(F.max(col("toxic").cast("long")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labeled_docs = docs.select(columns.doc_id(), _valid_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    with spooled(
        labeled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    ) as examples:
        features, information_gain = _select_features(examples, max_features)
        feature_vectors = (
            examples.mapInArrow(
                partial(_featurize_batches, features), "columns array<long>, toxic long"
            )
            .groupBy("columns", "toxic")
            .agg(count("*").alias("weight"))
            .withColumn("values", array_repeat(lit(1), size("columns")))
        )
        schema = "columns array<long>, values array<long>, weight double"
        deltas = (
            examples.mapInArrow(
                partial(_iter_counterfactual_deltas, features, swapper), schema
            )
            .groupBy("columns", "values")
            .agg(F.round(F.sum("weight"), 6).alias("weight"))
        )
        feature_vectors = feature_vectors.orderBy("columns", "toxic").toArrow()
        deltas = deltas.orderBy("columns", "values").toArrow()
    if not len(feature_vectors):
        return ToxicityModel(features, np.empty(0), _UNTRAINED_INTERCEPT)
    targets = feature_vectors["toxic"].to_numpy()
    penalty_factors = 1 + _MIN_INFORMATION_GAIN / np.maximum(information_gain, 1)
    solution = paired_logistic.minimise(
        _to_sparse_matrix(feature_vectors),
        targets,
        _to_sparse_matrix(deltas),
        penalty_factors,
        objective,
    )
    return ToxicityModel(features, *solution)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and including duplicates."""
    return docs.where(model.score() < threshold)


def _valid_text() -> Column:
    return make_valid_utf8(columns.text()).alias("text")


def _iter_token_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for words, then for each prefix length, never splitting a text."""
    for text_slice in units.iter_slices(texts):
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(
                texts[text_slice], _NON_ASCII_PUNCTUATION_PATTERN, " "
            )
        )
        data, offsets = arrays.from_binary(normalized)
        words = units.Words(
            arrays.to_binary(_ASCII_PUNCTUATION_TO_SPACE[data], offsets)
        )
        rows = np.repeat(
            np.arange(text_slice.start, text_slice.stop), np.diff(words.bounds)
        )
        yield rows, words.hashes()
        for length in _STEM_BYTES:
            word_indices = np.flatnonzero(words.stops - words.starts >= length)
            yield rows[word_indices], arrays.mix64(
                words.heads[word_indices] << (64 - 8 * length)
            )


def _deduplicate_features(
    rows: np.ndarray, hashes: np.ndarray, times: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce token occurrences to distinct (row, feature) pairs, grouped by feature."""
    unique_hashes, token_ids = np.unique(
        hashes >> _LEVEL_BITS << _LEVEL_BITS, return_inverse=True
    )
    pairs, counts = np.unique(token_ids << 32 | rows, return_counts=True)
    levels, pair_indices = np.nonzero(
        np.less_equal.outer(_OCCURRENCE_THRESHOLDS, counts * times)
    )
    token_ids, rows = np.divmod(pairs[pair_indices], 1 << 32)
    return rows, unique_hashes[token_ids] | levels.astype(np.uint64)


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[FeatureVocabulary, np.ndarray]:
    """Return the top features by information gain, along with their gains.

    Only features that indicate toxicity are eligible, so harmless text can never offset an insult.
    """
    total_count, toxic_count = map(
        lit, examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    )
    present_counts = col("toxic"), col("texts")
    absent_counts = toxic_count - col("toxic"), total_count - col("texts")
    information_gain = (
        _entropy(toxic_count, total_count)
        - _entropy(*present_counts)
        - _entropy(*absent_counts)
    )
    top_features = (
        examples.mapInArrow(_count_features, "feature long, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where(
            (col("toxic") > 1)
            & (_odds(*present_counts) >= _MIN_ODDS_RATIO * _odds(*absent_counts))
        )
        .select("feature", information_gain.alias("information"))
        .orderBy(desc("information"), "feature")
        .limit(max_features)
        .toArrow()
    )
    hashes = top_features["feature"].to_numpy().view(np.uint64)
    return (
        FeatureVocabulary(hashes),
        top_features["information"].to_numpy()[np.argsort(hashes)],
    )


def _odds(toxic_count: Column, total_count: Column) -> Column:
    return (toxic_count + 0.5) / (total_count - toxic_count + 0.5)


def _entropy(toxic_count: Column, total_count: Column) -> Column:
    """Return the binary label entropy in nats, multiplied by `total_count`."""
    total_term, *class_terms = (
        n * log(greatest(n, lit(1)))
        for n in (total_count, toxic_count, total_count - toxic_count)
    )
    return total_term - sum(class_terms)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for rows, hashes in starmap(
            _deduplicate_features, _iter_token_hashes(batch["text"])
        ):
            starts, text_counts = arrays.find_runs(hashes)
            features = hashes[starts].view("i8")
            toxic_counts = np.add.reduceat(labels[rows], starts)
            yield pa.record_batch(
                {"feature": features, "texts": text_counts, "toxic": toxic_counts}
            )


def _extract_feature_lists(
    features: FeatureVocabulary, texts: pa.Array, times: int = 1
) -> pa.Array:
    rows, feature_ids = features.present(texts, times)
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), feature_ids
    )


def _featurize_batches(
    features: FeatureVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        feature_lists = _extract_feature_lists(features, batch["text"])
        yield pa.record_batch({"columns": feature_lists, "toxic": batch["toxic"]})


def _iter_counterfactual_deltas(
    features: FeatureVocabulary,
    swapper: IdentityTermSwapper,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield feature deltas for all counterfactual pairs, a few megabytes of sentences at a time."""
    buffered_pairs, buffered_chars = [], 0
    for batch in batches:
        has_identity_term = pc.match_substring_regex(
            batch["text"], swapper.any_term, ignore_case=True
        )
        for text in batch["text"].filter(has_identity_term):
            for pair in swapper.pairs(text.as_py()):
                buffered_pairs.append(pair)
                buffered_chars += len(pair[0])
                if buffered_chars >= _PAIR_BATCH_CHARS:
                    yield _compute_feature_deltas(features, buffered_pairs)
                    buffered_pairs, buffered_chars = [], 0
    yield _compute_feature_deltas(features, buffered_pairs)


def _compute_feature_deltas(
    features: FeatureVocabulary, pairs: list[tuple[str, str, float]]
) -> pa.RecordBatch:
    """Return nonzero deltas per pair: +1 for original-only features, -1 for swapped-only features.

    Pairs are compared at each occurrence threshold, since a text may mention a group many times.
    """
    sentences = pa.array(
        [sentence for pair in pairs for sentence in pair[:2]], pa.string()
    )
    deltas = []
    for times in _OCCURRENCE_THRESHOLDS:
        feature_sets = list(
            map(set, _extract_feature_lists(features, sentences, times).to_pylist())
        )
        for original, swapped, (*_, weight) in zip(
            feature_sets[::2], feature_sets[1::2], pairs
        ):
            if changed_features := sorted(original ^ swapped):
                signs = [
                    1 if feature in original else -1 for feature in changed_features
                ]
                deltas.append(
                    {"columns": changed_features, "values": signs, "weight": weight}
                )
    return pa.RecordBatch.from_pylist(deltas, _FEATURE_DELTA_SCHEMA)


def _to_sparse_matrix(table: pa.Table) -> WeightedSparseMatrix:
    return WeightedSparseMatrix(
        pc.list_parent_indices(table["columns"]).to_numpy(),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy().astype(np.float64),
        table["weight"].to_numpy().astype(np.float64),
    )
