"""Isolated Spark sessions, so the library never has to modify the caller's configuration."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same context with the config of ``spark`` plus ``overrides``."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited.get(key) != value:
            session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to ``session``, so queries built on it use that session's config."""
    if df.sparkSession is session:
        return df
    view_name = f"graphweft_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        # Unlike ``catalog.dropGlobalTempView``, this does not uncache the data.
        session._jsparkSession.sessionState().catalog().dropGlobalTempView(view_name)
