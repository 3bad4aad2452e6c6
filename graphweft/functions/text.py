"""Column expressions for parsing edge-list and comma-separated lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_extract,
    replace,
    split_part,
    translate,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_FIRST_TWO_FIELDS_PATTERN = r"\A[ \t]*([^ \t]*)[ \t]*([^ \t]*)"


def parse_strict_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long. Return null on other input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def leading_fields(line: Column) -> tuple[Column, Column]:
    """Extract the first two space- or tab-delimited fields. A missing field is an empty string."""
    first, second = (
        regexp_extract(line, _FIRST_TWO_FIELDS_PATTERN, group) for group in (1, 2)
    )
    return first, second


def comma_field(line: Column, position: int) -> Column:
    """Return the field at 1-based ``position`` of an unquoted CSV line, or an empty string."""
    return split_part(line, lit(","), lit(position))


def comma_count(line: Column) -> Column:
    """Count the commas in a line."""
    return octet_length(line) - octet_length(replace(line, lit(",")))


def sanitize_field(text: Column) -> Column:
    """Replace field and line delimiters in ``text`` with spaces."""
    return translate(text, ",\r\n", "   ")
