"""Strict JSON parsing with Spark's built-in parsers. Arguments and return values are SQL strings.

`from_json` and `parse_json` stop after the first value, so both accept `{} and more`. To detect
trailing content, the input is wrapped in an array between two sentinels that contain its hash.
It is exactly one JSON value if the parsed array has three elements and both sentinels are intact.
An input cannot forge a sentinel, because it would have to contain its own hash.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"""


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bind_once(name: str, value: str, expression: str) -> str:
    """Bind `name` to `value` within `expression`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _wrap_with_sentinels(text: str) -> str:
    sentinel_sql = f"""'{{"seal":', xxhash64({text}), '}}'"""
    return f"""concat('{{"parts":[', {sentinel_sql}, ',', {text}, ',', {sentinel_sql}, ']}}')"""


def parse_typed(text: str, fields: str) -> str:
    """Parse the JSON object in `text` as a struct of `fields`; null if it is malformed or a field has the wrong type."""
    schema = f"parts array<struct<seal: bigint, {fields}>>, unread string"
    return bind_once(
        "sealed",
        f"from_json({_wrap_with_sentinels(text)}, '{schema}', {_STRICT_OPTIONS})",
        f"""if(sealed.unread IS NULL AND size(sealed.parts) = 3
               AND get(sealed.parts, 0).seal = xxhash64({text}) AND get(sealed.parts, 2).seal = xxhash64({text}),
               get(sealed.parts, 1), NULL)""",
    )


def parse_variant(text: str, data_type: str = "variant") -> str:
    """Parse `text` as a variant and cast it to `data_type`; null if it is malformed or the cast fails."""
    return bind_once(
        "sealed",
        f"try_parse_json({_wrap_with_sentinels(text)})",
        f"""if(try_variant_get(sealed, '$.parts[0].seal', 'bigint') = xxhash64({text})
               AND try_variant_get(sealed, '$.parts[2].seal', 'bigint') = xxhash64({text}),
               try_variant_get(sealed, '$.parts[1]', '{data_type}'), NULL)""",
    )


def is_string(variant: str) -> str:
    """Return whether the variant is a JSON string, the only JSON type that casts to binary."""
    return f"(try_cast({variant} AS binary) IS NOT NULL)"


def scalar_type(variant: str) -> str:
    """Return the JSON type of a scalar variant: 'null', 'string', 'boolean' or 'number'."""
    return f"""CASE WHEN is_variant_null({variant}) THEN 'null' WHEN {is_string(variant)} THEN 'string'
        WHEN schema_of_variant({variant}) = 'BOOLEAN' THEN 'boolean' ELSE 'number' END"""


def encode_long_integers(text: str) -> str:
    """Replace integers of 38 or more digits with placeholders, as a variant would round them or overflow to infinity.

    A placeholder is 10^37 plus the number's 1-based token position, so it is still an integer
    and still too large for any column.
    """
    placeholder_sql = rf"if(token RLIKE r'^-?[1-9]\d{{37,}}\z', concat('1', lpad(place + 1, 37, '0')), token)"
    encoded_sql = f"array_join(transform({_tokens(text)}, (token, place) -> {placeholder_sql}), '')"
    return rf"if({text} RLIKE r'\d{{38}}', {encoded_sql}, {text})"


def decode_long_integer(digits: str, text: str) -> str:
    """Restore the original digits of a number parsed from `encode_long_integers(text)`."""
    position_sql = rf"nullif(try_cast(regexp_extract({digits}, r'^10{{28}}(\d{{9}})\z') AS int), 0)"
    return f"if({position_sql} IS NULL, {digits}, try_element_at({_tokens(text)}, {position_sql}))"


def may_have_long_integer(variant: str) -> str:
    """Return whether the variant may contain an integer that needs a placeholder. False positives are possible."""
    return rf"coalesce(to_json({variant}) RLIKE r'\dE\d\d|Infinity|\d{{38}}', false)"


def _tokens(text: str) -> str:
    """Tokenise JSON text losslessly into strings, numbers and the text between them."""
    return rf"""regexp_extract_all({text}, r'(?s)"(?:[^"\\]++|\\.?)*+"?|[-+.\deE]++|[^-+.\deE"]++', 0)"""
