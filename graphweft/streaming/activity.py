"""Streaming activity analytics: daily follower changes, trends, a feed, follow-backs and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    lag,
    when,
    window,
)

from graphweft.functions.dates import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    period_index,
    utc_date,
)
from graphweft.functions.people import format_activity_line
from graphweft.operators.changes import (
    FOLLOW,
    UNFOLLOW,
    filter_edge_changes,
    filter_follow_events,
)
from graphweft.operators.edges import get_endpoints, join_endpoints, drop_self_loops
from graphweft.plans.checkpoints import materialize
from graphweft.plans.ordering import top_per_group
from graphweft.plans.skew import salted_lookup_join
from graphweft.sources.stored import VersionedTable
from graphweft.streaming.flow import StreamingFlow, deduplicate_events, apply_watermark

# Schemas of the output tables.
DAILY_CHANGES_SCHEMA = "id BIGINT, event_day DATE, follows BIGINT, unfollows BIGINT, net BIGINT, late BIGINT"
TRENDS_SCHEMA = "window_start TIMESTAMP_LTZ, place INT, id BIGINT, new_followers BIGINT"
FEED_SCHEMA = "event_id BIGINT, event_time TIMESTAMP_LTZ, src BIGINT, dst BIGINT, weight INT, line STRING"
FOLLOW_BACKS_SCHEMA = (
    "event_id BIGINT, reply_id BIGINT, src BIGINT, dst BIGINT, delay_seconds BIGINT"
)
BURSTS_SCHEMA = "src BIGINT, started_at TIMESTAMP_LTZ, ended_at TIMESTAMP_LTZ, follows BIGINT, targets BIGINT"


def track_daily_changes(
    events: DataFrame, table: VersionedTable, lateness: str | None = None
) -> StreamingFlow:
    """Upsert follow and unfollow counts per account and UTC day into ``table``.

    Late events update the day of their event time. ``late`` counts the events logged more than an
    hour after they occurred.
    """
    changes = deduplicate_events(filter_edge_changes(events), lateness)
    counts = changes.groupBy("dst", window("event_time", "1 day")).agg(
        count_if(col("kind") == FOLLOW).alias("follows"),
        count_if(col("kind") == UNFOLLOW).alias("unfollows"),
        count_if(micros_between("event_time", "logged_at") > HOUR).alias("late"),
    )
    daily_changes = counts.withColumn(
        "event_day", utc_date(col("window.start"))
    ).selectExpr(
        "dst AS id",
        "event_day",
        "follows",
        "unfollows",
        "follows - unfollows AS net",
        "late",
    )
    return StreamingFlow(daily_changes, "update", table.upsert)


def track_trends(
    events: DataFrame,
    table: VersionedTable,
    top_n: int,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    lateness: str | None = None,
) -> StreamingFlow:
    """Maintain the ``top_n`` accounts by distinct new followers per sliding window in ``table``.

    Counts never decrease, so each batch only needs to rank a window's previous top accounts and
    the accounts whose counts changed.
    """
    follows = apply_watermark(drop_self_loops(filter_follow_events(events)), lateness)
    pairs = follows.select(
        window("event_time", window_duration, slide_duration), "dst", "src"
    ).dropDuplicates()
    counts = pairs.groupBy("window", "dst").count()

    def write_batch(batch_df: DataFrame, version: int) -> None:
        windows = batch_df.select("window_start").distinct()
        previous_top = (
            table.read(version - 1)
            .join(windows, "window_start")
            .select(*batch_df.columns)
        )
        grouped = previous_top.union(batch_df).groupBy("window_start", "id")
        candidates = grouped.agg(F.max("new_followers").alias("new_followers"))
        ranked = top_per_group(
            candidates, ["window_start"], [desc("new_followers"), "id"], top_n
        )
        table.upsert(
            ranked.select("window_start", "place", "id", "new_followers"), version
        )

    follower_counts = counts.selectExpr(
        "window.start AS window_start", "dst AS id", "count AS new_followers"
    )
    return StreamingFlow(follower_counts, "update", write_batch)


def build_likes_feed(
    events: DataFrame,
    profiles: VersionedTable,
    table: VersionedTable,
    weight_threshold: int,
    lateness: str | None = None,
) -> StreamingFlow:
    """Append a feed line naming both accounts for each follow above ``weight_threshold``."""

    def write_batch(batch_df: DataFrame, version: int) -> None:
        names = materialize(
            profiles.rows_for(get_endpoints(batch_df)).select("id", "name")
        )
        enriched = join_endpoints(batch_df, names, how="left")
        line = format_activity_line(col("src_name"), col("dst_name"))
        table.append(enriched.select(*batch_df.columns, line.alias("line")), version)

    high_weight_follows = filter_follow_events(events).where(
        col("weight") > weight_threshold
    )
    likes = high_weight_follows.select("event_id", "event_time", "src", "dst", "weight")
    return StreamingFlow(deduplicate_events(likes, lateness), "append", write_batch)


def detect_follow_backs(
    events: DataFrame,
    table: VersionedTable,
    within_hours: int,
    lateness: str | None = None,
) -> StreamingFlow:
    """Append each pair of a follow and a later reciprocal follow within ``within_hours``.

    The stream self-join is keyed on account pair and time bucket, so a pair with a long history
    is matched only against its recent events.
    """
    follows = drop_self_loops(filter_follow_events(events)).select(
        "event_id", "event_time", "src", "dst"
    )
    period = period_index(col("event_time"), within_hours * HOUR)
    follows = deduplicate_events(follows, lateness).withColumn("period", period)
    initial_follows = follows.withColumn(
        "period", expr("explode(array(period, period + 1))")
    )
    replies = follows.toDF("reply_id", "reply_time", "dst", "src", "period")
    # The time range condition lets Spark evict old state. It is padded because Spark adds whole
    # days in local time; the exact limit is applied below.
    matched = initial_follows.join(replies, ["src", "dst", "period"]).where(
        f"reply_time > event_time AND reply_time <= event_time + INTERVAL {within_hours + 2} HOURS"
    )
    delay = micros_between("event_time", "reply_time")
    follow_backs = matched.where(delay <= within_hours * HOUR).select(
        "event_id",
        "reply_id",
        "src",
        "dst",
        floor(delay / SECOND).alias("delay_seconds"),
    )
    return StreamingFlow(follow_backs, "append", table.append)


def detect_bursts(
    events: DataFrame,
    activity: VersionedTable,
    table: VersionedTable,
    gap_minutes: int,
    min_follows: int,
    lateness: str | None = None,
) -> StreamingFlow:
    """Maintain sessions of at least ``min_follows`` follows with no gap over ``gap_minutes``.

    Follows are pre-aggregated into ``activity`` by source, target and slot (a tumbling window of
    ``gap_minutes``). A session boundary cannot fall inside a slot, so each batch recomputes its
    sources' bursts from their slots, whose number depends only on the time span. A late event can
    therefore merge two bursts.
    """
    follows = deduplicate_events(
        filter_follow_events(events).drop("kind", "weight", "logged_at"), lateness
    )
    counts = follows.groupBy(
        "src", window("event_time", f"{gap_minutes} minutes"), "dst"
    ).agg(
        count("*").alias("follows"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        activity.upsert(batch_df, version)
        history = materialize(activity.rows_for(batch_df.select("src"), version))
        previous_bursts = table.rows_for(batch_df.select("src"), version - 1)
        table.revise(
            previous_bursts,
            _sessionize_bursts(history, gap_minutes * MINUTE, min_follows),
            version,
        )

    return StreamingFlow(
        counts.withColumn("slot", col("window.start")).drop("window"),
        "update",
        write_batch,
    )


def _sessionize_bursts(
    history: DataFrame, gap_micros: int, min_follows: int
) -> DataFrame:
    slots = history.groupBy("src", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    window_spec = Window.partitionBy("src").orderBy("slot")
    is_same_session = (
        micros_between(lag("last").over(window_spec), "first") <= gap_micros
    )
    session_starts = slots.withColumn(
        "start", when(is_same_session, None).otherwise(col("first"))
    )
    slot_sessions = session_starts.select(
        "src", "slot", F.max("start").over(window_spec).alias("started_at")
    )
    sessionized = salted_lookup_join(history, slot_sessions, ["src", "slot"])
    sessions = sessionized.groupBy("src", "started_at").agg(
        F.max("last").alias("ended_at"),
        F.sum("follows").alias("follows"),
        count_distinct("dst").alias("targets"),
    )
    return sessions.where(col("follows") >= min_follows)
