"""Edge cost expressions derived from the ``weight`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, raise_error


def weight_or_one() -> Column:
    """Return the edge weight, defaulting to 1 if it is null."""
    return coalesce("weight", lit(1))


def weight_plus_one() -> Column:
    """Return the edge weight plus a per-hop cost of 1, as a long."""
    return weight_or_one().cast("long") + 1


def required(cost: Column) -> Column:
    """Return ``cost``, failing the job on null so that paths cannot silently skip the edge."""
    error_message = format_string("the edge from %s to %s has no cost", "src", "dst")
    return coalesce(cost, raise_error(error_message))
