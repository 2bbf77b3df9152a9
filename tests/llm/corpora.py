"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "node",
        "name",
        "size",
        "bucket",
        "score",
        "kept",
        "suspect",
        "print",
    ),
    *(
        "sender",
        "target",
        "position",
        "shard",
        "start",
        "toxic",
        "copy",
        "count",
        "a.b",
    ),
    *("vector", "payload", "digest", "original", "fingerprint", "component_id"),
)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, blanks, multibyte text, long texts, and duplicate ids and/or texts."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "Zoé\u00a0ゼ \x00\x1c \U0001f600 É"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9005, generate_text(rng, 50)),
        (None, duplicate_text),
        (None, generate_text(rng, 50)),
        (None, None),
        (-9006, long_text),
        (2**62, long_text[len(long_text) // 2 :]),
        (9007, "la " * 3000),
        (9008, "x" * 30_000),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows and add the conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return add_conflicting_columns(spark.createDataFrame(table)).repartition(partitions)


def generate_overlapping_documents(rng: random.Random, count: int) -> list[tuple]:
    """Generate documents that share excerpts of a few passages, skewed toward one passage."""
    passages = [generate_text(rng, length).split() for length in (45, 45, 80, 700)]

    def generate_segment() -> str:
        passage = rng.choice([passages[0]] * 4 + passages)
        excerpt = passage[rng.randrange(8) : len(passage) - rng.randrange(8)]
        if rng.random() < 0.3:
            excerpt[rng.randrange(len(excerpt))] = "changed"
        return f"{generate_text(rng, rng.randrange(40))} {rng.choice((' ', ' ', '\n\t')).join(excerpt)}"

    ids = rng.sample(range(5 * count), count)
    return [
        (doc_id, " ".join(generate_segment() for _ in range(rng.randrange(3))))
        for doc_id in ids
    ]


def collect_row_counts(result: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row over the given columns (all columns by default)."""
    records = result.selectExpr(*columns or ["*"]).toArrow().to_pylist()
    return Counter(tuple(row.values()) for row in records)
