"""Decode a column of JSON text, once per row."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cuffline.functions import json_values
from cuffline.operators.columns import Stages, with_staged_columns
from cuffline.session import configure_session


def with_envelope(df: DataFrame, source: str = "msg_value") -> DataFrame:
    """Add `kind` ('object', 'not_object' or, for malformed text, 'json') and `envelope`.

    The envelope is null unless the text is exactly one JSON object.
    """
    configure_session(df.sparkSession)
    return with_staged_columns(df, _decoding_stages(source))


@cache
def _decoding_stages(source: str) -> Stages:
    text, envelope = col(source), col("envelope")
    kind = (
        when(~json_values.is_fully_parsed(envelope, text), "json")
        .when(
            json_values.unwrap_envelope(
                envelope, json_values.ANY_OBJECT_SCHEMA
            ).isNull(),
            "not_object",
        )
        .otherwise("object")
    )
    return (
        {"envelope": json_values.parse_envelope(text)},
        {"kind": kind},
        {"envelope": when(col("kind") == "object", envelope)},
    )
