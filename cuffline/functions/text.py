"""String helpers for names, resource references and word matching."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    exists,
    get,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    split,
    substring_index,
)

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Trim all leading and trailing Unicode whitespace, not just spaces."""
    return btrim(text, lit(WHITE_SPACE))


def lookup_value(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up `key` in a small literal map, returning null if absent. `key` is evaluated once."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def extract_reference_id(reference: Column) -> Column:
    """Extract the id from a bare, relative or absolute resource reference."""
    return substring_index(reference, "/", -1)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_first_word(text: Column) -> tuple[Column, Column]:
    """Split on whitespace into the first word and the remainder. A missing part is null."""
    whitespace_pattern = f"[{WHITE_SPACE}]+"
    parts = split(
        regexp_replace(text, f"^{whitespace_pattern}", ""), whitespace_pattern, 2
    )
    return null_if_empty(get(parts, 0)), null_if_empty(get(parts, 1))


def has_word(text: Column, word: str) -> Column:
    """Check whether any token (a run of letters, marks and digits) equals `word`, ignoring case."""
    term = lower(lit(word))
    return exists(
        split(text, r"[^\p{L}\p{M}\p{Nd}]+"), lambda token: lower(token) == term
    )
