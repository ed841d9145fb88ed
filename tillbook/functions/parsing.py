"""Strict parsers for raw text: scalar values, CSV records and JSON documents.

Spark's casts and file parsers are permissive: ``2025`` casts to a date, and trailing text after a
JSON document is ignored. Ingestion must detect such input, so these expressions accept only the
documented formats and return null otherwise. Each function takes a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    format_string,
    from_json,
    json_array_length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
# Spark's cast rejects 0e50 and stalls or fails on exponents in the millions, so those values bypass it.
_ZERO_WITH_EXPONENT = r"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++"
_CASTABLE_DECIMAL = rf"(?!{_ZERO_WITH_EXPONENT}){_MANTISSA}(?:[eE][+-]?0*\d{{1,5}})?"
_ZERO_OR_UNDERFLOW_DECIMAL = rf"(?:{_ZERO_WITH_EXPONENT}|{_MANTISSA}[eE]-\d++)"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "date": _DATE,
    "timestamp_ntz": rf"{_DATE} {_TIME}(?:\.\d{{1,6}})?",
}

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_ISO_TIMESTAMP = rf"{_DATE}T{_TIME}(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)"
_RFC2822_TIMESTAMP = (
    rf"[A-Za-z]{{3}}, (\d\d) ({_MONTHS}) (?!0000)(\d{{4}}) ({_TIME}) ([+-]\d\d)(\d\d)"
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r'[^",\r\n]*+'
_CSV_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
_PLAIN_CSV_RECORD = r'\A[^",\r\n]++(?:,[^",\r\n]++)*+\z'
_NEXT_CSV_FIELD = rf'\G"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?,'

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_JSON_NUMBER = rf'\G((?:[^"\d-]++|{JSON_STRING})*+)([\d.eE+-]++)'
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def _anchor_with_padding(pattern: str) -> str:
    return rf"\A *+{pattern} *+\z"


def parse_value(column: str, data_type: str) -> Column:
    """Parse a string column as ``data_type``, returning null for null or unparseable input.

    Strings are returned unchanged. Other types ignore surrounding spaces and accept only ASCII digits:
    integers with an optional sign; decimals with an optional point and exponent, rounded to the
    scale with ties away from zero; valid dates as ``yyyy-MM-dd``; and valid timestamps as
    ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits. Numbers must not overflow their type.
    """
    if data_type == "string":
        return col(column)
    cast_sql = f"try_cast(trim({column}) AS {data_type})"
    if data_type.startswith("decimal"):
        casts = {
            _CASTABLE_DECIMAL: cast_sql,
            _ZERO_OR_UNDERFLOW_DECIMAL: f"CAST(0 AS {data_type})",
        }
    else:
        casts = {_TYPE_PATTERNS[data_type]: cast_sql}
    cases = (
        f"WHEN {column} RLIKE r'{_anchor_with_padding(pattern)}' THEN {expr}"
        for pattern, expr in casts.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def parse_timestamp(column: str) -> Column:
    """An instant written like ``Tue, 01 Dec 2026 09:01:15 +0100`` or ``2026-12-01T09:01:15+01:00``.

    The weekday is not checked. Any other text, and an impossible date or time, gives null.
    """
    text = trim(column)
    month = array_position(split(lit(_MONTHS), r"\|"), substring(text, 9, 3))
    iso_text = regexp_replace(
        text, lit(_RFC2822_TIMESTAMP), format_string("$3-%02d-$1T$4$5:$6", month)
    )
    return (
        when(text.rlike(_anchor_with_padding(_RFC2822_TIMESTAMP)), iso_text)
        .when(text.rlike(_anchor_with_padding(_ISO_TIMESTAMP)), text)
        .try_cast("timestamp")
    )


def split_csv_record(column: str) -> Column:
    """Split a CSV record into unquoted fields, with empty fields as null. Return null if the quoting is malformed."""
    record = col(column)
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_CSV_FIELD))
    fields = transform(
        raw_fields, lambda text: when(text != "", replace(text, lit('""'), lit('"')))
    )
    return when(record.rlike(_PLAIN_CSV_RECORD), split(record, ",")).when(
        record.rlike(_CSV_RECORD), fields
    )


def quote_json_numbers(column: str) -> Column:
    """Quote the numbers in a JSON string so that ``from_json`` does not parse them as doubles."""
    return regexp_replace(column, _NEXT_JSON_NUMBER, '$1"$2"')


def parse_json_object(column: str, schema: str) -> Column:
    """Strictly parse a string column as a single JSON object with the given ``schema``.

    Check the result with :func:`is_well_formed` before using its fields.
    """
    # from_json ignores text after the first value; wrapping it in an array makes trailing text a parse error.
    is_single_value = json_array_length(concat(lit("["), col(column), lit(",0]"))) == 2
    return when(
        is_single_value, from_json(column, f"{schema}, _malformed string", _STRICT_JSON)
    )


def is_well_formed(column: str) -> Column:
    """Check whether :func:`parse_json_object` returned an object that matches the schema."""
    return F.expr(f"{column} IS NOT NULL AND {column}._malformed IS NULL")
