"""Strict parsing of schemaless JSON.

`parse_wrapped_json` parses a string once, and each field is then extracted separately with a
declared type. An invalid field therefore never affects the others.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    ltrim,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

JSON_WHITE_SPACE = " \t\r\n"
# Maps VARIANT types to JSON type names. All other VARIANT types are numbers.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}

# A VARIANT stores a number's value, not its text. Only integers of up to 18 digits, other than -0,
# round-trip unchanged.
LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE]|-?\d{19})"
STRING = r'"(?:[^"\\]++|\\.)*+"'
PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
NUMBER_VALUE_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
NEXT_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:{STRING}|[^"\d-]++|{PLAIN_INTEGER_PATTERN})*+)({NUMBER_VALUE_PATTERN})'
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value. By default Spark rejects the whole input."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_blank(text: Column) -> Column:
    return text.isNull() | (ltrim(text, lit(JSON_WHITE_SPACE)) == "")


def may_have_key(text: Column, key: str) -> Column:
    """Prefilter cheaply before parsing: an alphabetic key is either literal or Unicode-escaped."""
    return text.contains(f'"{key}"') | text.contains("\\u")


def quote_lossy_numbers(text: Column) -> Column:
    """Quote numbers that would not round-trip through parsing. Malformed JSON stays malformed."""
    quoted = regexp_replace(text, NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')
    return when(text.rlike(LOSSY_NUMBER_PATTERN), quoted).otherwise(text)


def parse_wrapped_json(text: Column, typed_numbers: bool = False) -> Column:
    """Parse `text` as the first element of a VARIANT array whose second is the text's hash.

    Spark's parser stops after the first complete value, so on its own it would accept `{} junk`.
    The hash is only parsed as the second element if `text` was exactly one value.

    Numbers keep their original text unless `typed_numbers` is set, which keeps them all numeric.
    """
    value = text if typed_numbers else quote_lossy_numbers(text)
    array_json = concat(
        lit("["), value, lit(","), xxhash64(text).cast("string"), lit("]")
    )
    return try_parse_json(array_json)


def is_single_object(wrapped: Column, text: Column) -> Column:
    """Check whether `text`, parsed into `wrapped`, is exactly one well-formed JSON object."""
    is_single_value = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(text)
    return is_single_value & ltrim(text, lit(JSON_WHITE_SPACE)).startswith("{")


def unwrap_value(wrapped: Column) -> Column:
    """Extract the value from its wrapper array. Unlike reading a field, this copies the value."""
    return try_variant_get(wrapped, "$[0]", "variant")


def text_field(wrapped: Column, path: str) -> Column:
    """Return a field as a string; null if missing, JSON null or nested under a non-object."""
    return _field(wrapped, path, "string")


def has_object(wrapped: Column, path: str) -> Column:
    return _field(wrapped, path, "struct<>").isNotNull()


def items(wrapped: Column, path: str) -> Column:
    """Return an array field's elements, each wrapped as the field `item`; null for non-arrays."""
    return transform(
        _field(wrapped, path, "array<variant>"),
        lambda value: to_variant_object(array(struct(value.alias("item")))),
    )


def has_content(wrapped: Column, path: str) -> Column:
    """Check whether a field holds a value other than JSON null or the empty string."""
    # Check for an object first, because reading one as a string would serialize all of it.
    return has_object(wrapped, path) | coalesce(
        text_field(wrapped, path) != "", lit(False)
    )


def integer_field(
    wrapped: Column, path: str, max_digits: int, signed: bool = False
) -> Column:
    """Return a field of 1 to `max_digits` digits, quoted or not, as a bigint; otherwise null."""
    text = text_field(wrapped, path)
    is_integer = text.rlike(rf"\A{'-?' if signed else ''}[0-9]{{1,{max_digits}}}\z")
    return when(is_integer, text.try_cast("bigint"))


def object_to_map(value: Column) -> Column:
    """Convert a VARIANT object to a map; return null for any other value."""
    return try_variant_get(value, "$", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return which of the six JSON types a VARIANT holds."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = map_from_arrays(lit(list(JSON_TYPES)), lit(list(JSON_TYPES.values())))
    return coalesce(try_element_at(type_names, variant_type), lit("number"))


def _field(wrapped: Column, path: str, data_type: str) -> Column:
    return try_variant_get(wrapped, f"$[0].{path}", data_type)
