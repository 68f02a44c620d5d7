"""Column expressions for parsing CSV text whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted or unquoted field and its comma. Possessive to avoid stack overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_csv_lines(content: Column) -> Column:
    """Split file content into non-empty lines, stripping any leading byte-order mark."""
    text = F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_csv_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), matched_fields).otherwise(F.split(line, ","))


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field; null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
