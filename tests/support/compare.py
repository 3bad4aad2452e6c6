"""Helpers for comparing job output with expected rows."""

import math
from datetime import UTC, datetime

from graphweft.jobs.catalog import get_job_sql


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of plain tuples."""
    return _sort_rows(df.collect())


def collect_by_id(df):
    """Collect a DataFrame as a dict keyed by its first column.

    Values are the second column for a two-column DataFrame, otherwise a tuple of the other columns.
    """
    rows = collect_sorted_rows(df)
    mapping = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(mapping) == len(rows), "the first column repeats"
    return mapping


def assert_same_rows(df, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats to nine digits."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        )
        assert is_match, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df, job, network):
    """Assert that the DataFrame has the same columns and rows as the job's reference SQL query."""
    expected = network.sql(get_job_sql(job))
    assert df.columns == expected.columns, f"{df.columns} are not {expected.columns}"
    assert_same_rows(df, expected.fetchall())


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
    return a == b


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_rows(rows):
    def sort_key(row):
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)
