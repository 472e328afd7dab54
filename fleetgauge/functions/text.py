"""Expressions for parsing CSV and JSON file contents stored in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    substring,
    transform,
    when,
)

_CSV_FIELD = r'\G("(?:[^"]|"")*+"|[^,]*+),'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def file_lines(body: Column, limit: int = -1) -> Column:
    """Split file contents on LF or CRLF line endings. `limit` works as in `split`."""
    return split(body, r"\r?\n", limit)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. `from_csv` would require one schema for all files."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def csv_header(body: Column) -> Column:
    """Parse the column names from the first line of a CSV file, stripping any byte-order mark."""
    first_line = regexp_replace(file_lines(body, 2)[0], r"\A\uFEFF", "")
    return transform(csv_fields(first_line), unquote)


def is_json_object(body: Column) -> Column:
    """Check whether the string is exactly one well-formed JSON object. Never returns null.

    Spark stops parsing after the first value. Wrapping the string in an array forces trailing content to be parsed,
    unless that content closes the array; wrapping it separately in an object catches that case.
    """
    in_array = from_json(
        concat(lit("["), body, lit("]")), "array<struct<>>", _STRICT_JSON
    )
    in_object = from_json(
        concat(lit('{"body":'), body, lit(',"whole":true}')),
        "whole boolean",
        _STRICT_JSON,
    )
    has_braces = body.rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
    return coalesce(has_braces & (size(in_array) == 1) & in_object["whole"], lit(False))


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant; return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
