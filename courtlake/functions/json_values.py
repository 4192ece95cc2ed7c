"""Strict parsing of JSON bodies and lenient casting of their values, using VARIANT.

Unlike `from_json`, VARIANT distinguishes a missing key from a null and `"12"` from `12`. The
helpers take and return SQL strings: they apply to about a hundred keys, including inside lambdas,
and a string reaches the JVM in one call where `Column` objects would take thousands.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from courtlake.runtime import unique_name

_NUMERIC_TEXT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_JSON_INTEGER_PATTERN = r'^("-?[0-9]+"|-?[0-9]+(\.0|\.[0-9]+E[0-9]+)?)$'
_INTEGER_ARRAY_PATTERN = r'^\[((("?)-?(0|[1-9][0-9]{0,17})\3|null)[,\]])+\z'
# Match `from_json` strings that may come from a non-string, or that VARIANT may format differently.
_MAYBE_NON_STRING_PATTERN = r'^(["\[{]|(-?[0-9][0-9.eE+-]*|true|false)\z)'
_MAYBE_REFORMATTED_PATTERN = r'^(["\[{-]|[0-9]+[.eE]|[0-9]{19})'

# A unique key prevents a body from spoofing the envelope around it.
_CHECKSUM_FIELD = unique_name("seal")
_STRICT_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '{_CHECKSUM_FIELD}_error')"""
# Well below the VARIANT size limit.
_MAX_TYPED_BYTES = 2**20


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrap_with_checksum(body: str) -> str:
    """Wrap a body in a `[body, hash]` JSON array and parse it.

    Spark's parser stops after the first value and ignores trailing content. The hash is the
    second element only if the body is exactly one JSON value.
    """
    return f"try_parse_json(concat('[', {body}, ',', xxhash64({body}), ']'))"


def _has_valid_checksum(envelope: str, body: str) -> str:
    return f"(try_variant_get({envelope}, '$[1]', 'bigint') <=> xxhash64({body}))"


def is_json(body: str) -> str:
    """Check whether a body is valid JSON of any type. Never null."""
    return _has_valid_checksum(_wrap_with_checksum(body), body)


def is_json_object(body: str) -> str:
    """Check whether a body is a valid JSON object."""
    return rf"({body} RLIKE r'^\s*\{{' AND {is_json(body)})"


def read_document(
    body: str, schema: str, result_sql: str, fast_path_sql: str = "NULL"
) -> str:
    """Build a generator yielding one value per row: `result_sql`, or null for invalid JSON.

    `result_sql` references the body as `doc`, cast to `schema`; mismatched parts are null.
    Spark inlines a projection into every filter and column that uses it, which would reparse
    the body each time. Generators are never inlined.

    A non-null `fast_path_sql` skips VARIANT parsing and must give the same value as `result_sql`.
    """
    valid_json_sql = f"filter(array({_wrap_with_checksum(body)}), json -> {_has_valid_checksum('json', body)})"
    typed_sql = f"transform({valid_json_sql}, json -> try_variant_get(json, '$[0]', '{schema}'))"
    value_sql = f"coalesce({fast_path_sql}, get(transform({typed_sql}, doc -> {result_sql}), 0))"
    return f"explode_outer(array({value_sql}))"


def read_typed(body: str, fields_ddl: str) -> str:
    """Parse a body as a struct; null unless it is a valid JSON object matching `fields_ddl`.

    Much cheaper than one VARIANT per value, but missing keys read as null and STRING fields
    accept values of any type: see `is_unambiguous_string` and `is_canonical_text`.
    """
    envelope = f"""concat('{{"{_CHECKSUM_FIELD}":[', {body}, ',{{"{_CHECKSUM_FIELD}":true}}]}}')"""
    schema = f"{_CHECKSUM_FIELD} array<struct<{fields_ddl}, {_CHECKSUM_FIELD}: boolean>>, {_CHECKSUM_FIELD}_error string"
    is_valid = f"typed.{_CHECKSUM_FIELD}_error IS NULL AND get(typed.{_CHECKSUM_FIELD}, 1).{_CHECKSUM_FIELD}"
    parsed_sql = f"from_json({envelope}, '{schema}', {_STRICT_OPTIONS})"
    document_sql = f"get(get(filter(array({parsed_sql}), typed -> {is_valid}), 0).{_CHECKSUM_FIELD}, 0)"
    is_eligible = rf"octet_length({body}) <= {_MAX_TYPED_BYTES} AND left({body}, 64) RLIKE r'^\s*\{{'"
    return f"if({is_eligible}, {document_sql}, NULL)"


def is_unambiguous_string(value: str) -> str:
    """Check whether a STRING from `read_typed` is guaranteed to match the `only_text` result."""
    return f"({value} RLIKE r'{_MAYBE_NON_STRING_PATTERN}') IS NOT TRUE"


def is_canonical_text(value: str) -> str:
    """Check whether a STRING from `read_typed` is guaranteed to match the `text` result."""
    return f"({value} RLIKE r'{_MAYBE_REFORMATTED_PATTERN}') IS NOT TRUE"


def let(name: str, value: str, result_sql: str) -> str:
    """Bind `value` to `name` within `result_sql`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {result_sql})[0]"


def object_type(keys: Iterable[str]) -> str:
    """Build a struct type with one VARIANT per key, which is SQL null only for a missing key."""
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def json_type(value: str) -> str:
    """Return a value's JSON type: string, number, boolean, null, array or object."""
    type_by_first_char = """map(
        '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null', '[', 'array', '{', 'object')"""
    return (
        f"coalesce({type_by_first_char}[substring(to_json({value}), 1, 1)], 'number')"
    )


def _is_text(value: str) -> str:
    return f"(schema_of_variant({value}) <=> 'STRING')"


def text(value: str) -> str:
    """Cast to STRING, preserving strings and nulls and serializing other values as JSON."""
    return f"CAST({value} AS STRING)"


def only_text(value: str) -> str:
    """Return a string value unchanged, or null for any other type."""
    return f"if({_is_text(value)}, {text(value)}, NULL)"


def whole_number(value: str) -> str:
    """Cast an integral value (`12`, `12.0`, `1.2e1`, `"12"`) to BIGINT; null otherwise."""
    return f"""
        CASE WHEN to_json({value}) RLIKE r'{_JSON_INTEGER_PATTERN}' AND try_cast({value} AS DOUBLE) % 1 = 0
            THEN try_cast({value} AS BIGINT)
        END"""


def whole_numbers(values: Iterable[str]) -> str:
    """Build an array with `whole_number` applied to each value.

    Nearly always, all values are nulls or plain integers, quoted or not. A fast path converts
    those in one call, which is several times faster than inspecting each VARIANT.
    """
    array_sql = f"array({', '.join(values)})"
    fast_path_sql = f"""if(
        numbers RLIKE r'{_INTEGER_ARRAY_PATTERN}',
        from_json(replace(numbers, '"', ''), 'array<bigint>'),
        NULL)"""
    return f"""coalesce(
        {let("numbers", f"to_json({array_sql})", fast_path_sql)},
        transform({array_sql}, value -> {whole_number("value")}))"""


def padded_int(value: str) -> str:
    """Cast an integral value or whitespace-padded digits (`" 07 "`) to INT; null otherwise."""
    return rf"""
        CASE
            WHEN {text(value)} RLIKE r'^\s*[0-9]+\s*\z' THEN try_cast({text(value)} AS INT)
            ELSE try_cast({whole_number(value)} AS INT)
        END"""


def flag(value: str) -> str:
    """Cast a number, numeric string or boolean to DOUBLE (true is 1); null otherwise."""
    return f"""
        CASE WHEN NOT {_is_text(value)} OR {text(value)} RLIKE r'{_NUMERIC_TEXT_PATTERN}'
            THEN try_cast({value} AS DOUBLE)
        END"""
