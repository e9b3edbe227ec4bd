"""Strict parsing of integers, CSV lines and JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.columns import bind_once

# Spark's JSON reader accepts single quotes and NaN by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CSV_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_integer(text: Column) -> Column:
    """Parse optionally signed, space-padded ASCII digits as a bigint, or return null if invalid."""
    return F.when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"^\p{IsWhite_Space}++|\p{IsWhite_Space}++\z", "")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and ignoring a trailing carriage return."""
    line = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Remove a CSV field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def parse_json_object(text: Column, *fields: str) -> Column:
    """Parse exactly one JSON object into a struct of ``fields`` ("name type"), or return null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by a sentinel element containing the text's hash. The parser only reaches
    the sentinel if the text is a complete object with no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    schema = f"array<struct<{', '.join([*fields, '_seal bigint'])}>>"

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(
            (F.array_size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == sentinel),
            parsed[0],
        )

    return bind_once(F.from_json(wrapped, schema, STRICT_JSON), unwrap_if_valid)
