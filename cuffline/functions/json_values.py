"""Strict JSON parsing and typed accessors for variant values.

Spark's parsers stop after the first value and ignore trailing content. To detect such content, the
text is parsed as the first element of an *envelope*, an array whose second element is a hash of
the text. The hash ends up as the second element only if the text is exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cuffline.functions.text import lookup_value, strip
from cuffline.schemas import Fields, to_ddl

# These options preserve nulls, microseconds and strings of any length in a JSON round trip.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "maxStringLen": str(2**31 - 1),
}

# A cast to this type succeeds for any JSON object and fails for all other values.
ANY_OBJECT_SCHEMA = "struct<_:variant>"

# Deeper nesting would overflow a task's stack, and number parsing is quadratic in the digit count.
MAX_NESTING_DEPTH = 999
MAX_NUMBER_DIGITS = 100_000

# As strict as the primary parse, with higher limits. The envelope and its wrapper add two levels.
_FALLBACK_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(MAX_NESTING_DEPTH + 2),
    "maxNumLen": str(MAX_NUMBER_DIGITS),
    "maxStringLen": JSON_OPTIONS["maxStringLen"],
}

_DECIMAL_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_FALSY_LITERALS = ("false", "0", "0.0", "-0.0", "[]", "{}")


def parse_envelope(text: Column) -> Column:
    """Parse text into an envelope, returning null if it is malformed.

    `try_parse_json` has low, fixed limits on number and string lengths. Only the input it rejects
    falls back to `from_json`, whose limits are configurable.
    """
    parts = (text, lit(","), xxhash64(text).cast("string"))
    parsed = try_parse_json(concat(lit("["), *parts, lit("]")))
    wrapped = concat(lit("[["), *parts, lit("]]"))
    return coalesce(
        parsed, get(from_json(wrapped, "array<variant>", _FALLBACK_PARSE_OPTIONS), 0)
    )


def is_fully_parsed(envelope: Column, text: Column) -> Column:
    """Check whether all of `text` was parsed into its envelope as a single JSON value."""
    return try_variant_get(envelope, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def diagnose_parser_limit(text: Column) -> Column:
    """Describe the parser limit that may have caused a parse failure, or return null if none.

    These limits reject even well-formed JSON. The size and field name limits are Spark's own.
    """
    bracket_count = length(text) - length(translate(text, "[{", ""))
    long_number_pattern = rf"(?<![\d.])[\d.]{{{MAX_NUMBER_DIGITS - 10}}}"
    exceeded_limit = (
        when(octet_length(text) > 16_000_000, "a parsed size of over 128 MiB")
        .when(
            text.rlike(long_number_pattern),
            f"a number of over {MAX_NUMBER_DIGITS:,} digits",
        )
        .when(
            bracket_count > MAX_NESTING_DEPTH,
            f"nesting of over {MAX_NESTING_DEPTH} levels",
        )
        .when(length(text) > 50_000, "a member name of over 50,000 characters")
    )
    return concat(
        lit("it is malformed or beyond a limit of the parser, such as "), exceeded_limit
    )


def unwrap_envelope(envelope: Column, data_type: str) -> Column:
    """Return the envelope's payload as `data_type`, or null if it cannot be cast."""
    return try_variant_get(envelope, "$[0]", data_type)


def extract_field(envelope: Column, path: str, data_type: str = "variant") -> Column:
    """Extract a payload field. Reading a non-string value as a string returns its JSON text."""
    return try_variant_get(envelope, f"$[0].{path}", data_type)


def extract_objects(envelope: Column, path: str, data_type: str) -> Column:
    """Extract an array of objects or a single object as an array. Invalid elements become null."""
    return coalesce(
        extract_field(envelope, path, f"array<{data_type}>"),
        array(extract_field(envelope, path, data_type)),
    )


def extract_first_object(envelope: Column, path: str, data_type: str) -> Column:
    """Extract an object field, or its first element if the field is an array."""
    return coalesce(
        extract_field(envelope, path, data_type),
        extract_field(envelope, f"{path}[0]", data_type),
    )


def json_type(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number' for a non-missing value."""
    type_names = {
        name.upper(): name for name in ("object", "array", "string", "boolean")
    }
    return coalesce(
        lookup_value(_variant_type(value), type_names | {"VOID": "null"}), lit("number")
    )


def _variant_type(value: Column) -> Column:
    """Return the variant's type name.

    Objects and arrays bypass `schema_of_variant`, which would overflow the stack on deep nesting.
    """
    return (
        when(value.try_cast(ANY_OBJECT_SCHEMA).isNotNull(), "OBJECT")
        .when(value.try_cast(f"array<{ANY_OBJECT_SCHEMA}>").isNotNull(), "ARRAY")
        .otherwise(schema_of_variant(value))
    )


def exact_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null. Only strings can be cast to binary."""
    return value.try_cast("binary").cast("string")


def exact_boolean(value: Column) -> Column:
    return when(_variant_type(value) == "BOOLEAN", value.try_cast("boolean"))


def exact_integer(value: Column) -> Column:
    return when(_variant_type(value) == "BIGINT", value.try_cast("bigint"))


def exact_number(value: Column) -> Column:
    return when(json_type(value) == "number", value.try_cast("double"))


def is_falsy(value: Column) -> Column:
    """Check whether a value is missing, null, false, zero, or an empty string, array or object."""
    is_falsy_literal = value.try_cast("string").isin(*_FALSY_LITERALS)
    return coalesce(exact_string(value) == "", is_falsy_literal, lit(True))


def as_text(value: Column) -> Column:
    """Return strings unchanged, JSON null as null, and any other value as compact JSON text.

    Spark renders 12.0 as 12, which would make distinct ids collide, so the ".0" is restored.
    """
    is_integral_decimal = (
        _variant_type(value).endswith(",0)") & value.try_cast("bigint").isNotNull()
    )
    json_text = concat(
        value.try_cast("string"), when(is_integral_decimal, ".0").otherwise("")
    )
    return coalesce(exact_string(value), json_text)


def lenient_number(value: Column) -> Column:
    """Coerce a number, a boolean or a string containing only a decimal number to double."""
    return _try_cast_number(value, _DECIMAL_PATTERN, "double")


def lenient_integer(value: Column) -> Column:
    """Coerce a number (truncated), a boolean or a string containing only an integer to bigint."""
    return _try_cast_number(value, _INTEGER_PATTERN, "bigint")


def _try_cast_number(value: Column, pattern: str, data_type: str) -> Column:
    text = exact_string(value)
    numeric_text = regexp_extract(strip(text), pattern, 0)
    return when(text.isNull(), value.try_cast(data_type)).otherwise(
        numeric_text.try_cast(data_type)
    )


def encode(*cols: Column | str) -> Column:
    """Serialize the columns as a JSON object."""
    return to_json(struct(*cols), JSON_OPTIONS)


def decode(text: Column | str, schema: Fields) -> Column:
    """Deserialize a JSON object written by `encode`, reading the fields in `schema`."""
    return from_json(text, to_ddl(schema), JSON_OPTIONS)
