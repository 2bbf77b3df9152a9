"""Shared column expressions for the `doc_id` and `text` columns of a documents table."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text().cast("binary").alias("text")


def row_hash() -> Column:
    """Hash the id and text to distinguish documents with duplicate or null ids."""
    return xxhash64(doc_id(), text()).alias("key")


def word_count() -> Column:
    return regexp_count(text(), lit(WORD_PATTERN)).cast("long")


def row_struct() -> Column:
    """Wrap all columns in a struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def tie_breaker() -> Column:
    """Return an arbitrary but deterministic sort key to break ties between `row_struct` values."""
    return xxhash64(to_json(col("row").withField("text", lit(""))))
