"""Test the predefined queries and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from cuffline.llm import queries, statements
from cuffline.storage import pin
from tests.comparison import assert_same_table
from tests.llm.corpora import collect_row_counts, make_documents_df, make_edge_case_rows

REFERENCE_SQL = {
    queries.exact_duplicates: statements.EXACT_DEDUP_SQL,
    queries.repeated_words_removed: statements.SUBSTRING_DEDUP_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
}

# Maps each query without reference SQL to (table whose IDs must all be returned, row invariant).
INVARIANTS = {
    queries.packed_pieces: (
        "documents",
        "offset + length <= 1024 AND start + length <= doc_tokens",
    ),
    queries.simhash_components: (
        "documents",
        "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id",
    ),
    queries.toxicity_scores: ("documents", "predicted = int(score >= 0.3)"),
    queries.cross_entropy_scores: ("documents", "target_loss > 0 AND abs(score) < 30"),
    queries.embedding_components: ("embeddings", "kept = (vec_id = component_id)"),
    queries.seen_bytes_removed: (
        "documents",
        "n_removed BETWEEN 50 * n_spans AND n_bytes",
    ),
    queries.source_mix: (
        "documents",
        "taken IN (0, size, 2 * size) AND target <= 2 * source_size",
    ),
}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("query", INVARIANTS)
def test_query_returns_all_ids_and_satisfies_invariant(spark, data_dir, query):
    table_name, invariant = INVARIANTS[query]
    input_df = queries.read_table(spark, data_dir, table_name)
    id_col = input_df.columns[0]
    assert set(collect_row_counts(query(spark, data_dir), id_col, invariant)) == set(
        collect_row_counts(input_df, id_col, "true")
    )


def test_each_pipeline_stage_produces_expected_rows(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    long_text = " ".join(f"q{n}" for n in range(3000))
    # A synthetic toxic document, an exact duplicate pair and a near duplicate.
    synthetic_rows = [
        (1, "stupid idiot, pathetic moron, loser"),
        (2, long_text),
        (3, long_text),
        (4, long_text + " end"),
    ]
    docs_df = make_documents_df(spark, synthetic_rows + make_edge_case_rows())
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == make_documents_df(spark, []).columns
        docs_df = pin(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = Counter(
            doc_id for doc_id, in collect_row_counts(docs_df, "doc_id").elements()
        )
    assert ids_by_stage["toxicity"] == Counter(
        doc_id for doc_id, _ in synthetic_rows[1:] + make_edge_case_rows()
    )
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == Counter(
        [2, 9001, 9005, None, None]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["simhash_dedup"] == Counter(
        [4, 9003]
    )
    assert set(ids_by_stage["mixing"]) == set(ids_by_stage["simhash_dedup"]) - {9002}
    assert set(ids_by_stage["mixing"].values()) == {1, 2}
    pieces = docs_df.collect()
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == ids_by_stage["mixing"]
    )
    assert all(
        piece.ids_crc32 == zlib.crc32(piece.ids) and piece.shard >= 0
        for piece in pieces
    )


def test_pipeline_runs_on_empty_tables(spark, folder):
    make_documents_df(spark, []).write.parquet((folder / "documents.parquet").path)
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    labels_df.write.parquet((folder / "labels.parquet").path)
    assert corpus_pipeline.run(spark, folder.path).isEmpty()
