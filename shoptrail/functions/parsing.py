"""Strict parsing of CSV lines and JSON messages. These expressions never raise on malformed input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHOLE_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
# ``from_csv`` treats this character as a record terminator and corrupts the next line. Lines never contain
# a line feed, so one is used as a placeholder for it during parsing.
_CSV_RECORD_END, _STAND_IN = "\uffff", "\n"
# The default ``charToEscapeQuoteEscaping`` would drop NUL characters inside quoted fields.
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": _CSV_RECORD_END,
}

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    The optimizer inlines a plain expression into every filter that references it, which would parse a line
    once per filtered field. It does not push predicates down through a generator such as ``explode``.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _parse_quoted_csv(line: Column, fields: Sequence[str]) -> Column:
    """Parse the leading fields of a CSV line containing quotes into a struct.

    Spark accepts an unterminated quote in the last field. Such a line was truncated and the value may be
    incomplete, so only complete fields are passed to the parser and the truncated field becomes null.
    """
    complete_fields = F.regexp_extract(
        line, rf"\A(?:{_WHOLE_CSV_FIELD}(?:,|\z)){{0,{len(fields)}}}", 0
    )
    schema = ", ".join(f"{name} string" for name in fields)
    return F.from_csv(
        F.replace(complete_fields, F.lit(_CSV_RECORD_END), F.lit(_STAND_IN)),
        schema,
        _CSV_OPTIONS,
    )


def with_csv_fields(rows: DataFrame, column: str, fields: Sequence[str]) -> DataFrame:
    """Add the leading fields of a CSV line as string columns. Missing or empty fields are null.

    Most lines have no quotes, so they are split on commas and bypass the CSV parser.
    """
    line = F.col(column)
    has_quotes = line.contains('"')
    parsed = F.struct(
        F.when(~has_quotes, F.split(line, ",", len(fields) + 1)).alias("plain"),
        F.when(has_quotes, _parse_quoted_csv(line, fields)).alias("quoted"),
    )

    def extract_field(index: int, name: str) -> Column:
        unquoted = F.replace(
            f"_csv.quoted.{name}", F.lit(_STAND_IN), F.lit(_CSV_RECORD_END)
        )
        return F.nullif(
            F.coalesce(F.get("_csv.plain", index), unquoted), F.lit("")
        ).alias(name)

    values = F.struct(
        *(extract_field(index, name) for index, name in enumerate(fields))
    )
    return (
        rows.transform(with_computed_once, "_csv", parsed)
        .transform(with_computed_once, "_values", values)
        .select(*rows.columns, "_values.*")
    )


def with_json_object(
    rows: DataFrame, text: Column, schema: str, name: str
) -> DataFrame:
    """Parse JSON text into the struct column ``name``, which is null unless the text is one complete object.

    ``from_json`` ignores anything after the first value, so the text is parsed as the first element of
    ``[text, null]`` to detect trailing content. Text that does not end with ``}`` could close the
    wrapper array itself, so it is not parsed at all.
    """
    ends_with_brace = F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    wrapped = F.when(ends_with_brace, F.concat(F.lit("["), text, F.lit(",null]")))
    parsed_df = with_computed_once(
        rows, "_json", F.from_json(wrapped, f"array<struct<{schema}>>", _JSON_OPTIONS)
    )
    is_single_value = (F.size("_json") == 2) & F.get("_json", 1).isNull()
    return parsed_df.select(
        *rows.columns, F.when(is_single_value, F.get("_json", 0)).alias(name)
    )
