"""Column expressions for names and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, pmod, when

YOUNGEST, OLDEST = 1, 120


def valid_age_or_null(age: Column) -> Column:
    """Return the age if it is within the valid range, otherwise null."""
    return when(age.between(YOUNGEST, OLDEST), age)


def age_decade(age: Column) -> Column:
    """Round the age down to a multiple of ten."""
    return age - pmod(age, lit(10))


def format_activity_line(follower: Column, followee: Column) -> Column:
    """Format an activity feed line. A missing name is rendered as ``null``."""
    return format_string("%s likes %s", follower, followee)


def format_oldest_follower_line(
    name: Column, follower: Column, has_follower: Column
) -> Column:
    """Format a follower report line. A missing name is rendered as ``null``."""
    follower_line = format_string("%s is the oldest follower of %s.", follower, name)
    no_follower_line = format_string("%s does not have any followers.", name)
    return when(has_follower, follower_line).otherwise(no_follower_line)
