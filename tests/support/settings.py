"""Temporarily override the configuration of the shared test Spark session."""

from contextlib import contextmanager


@contextmanager
def sql_settings(spark, settings):
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
