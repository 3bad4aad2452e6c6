"""Streaming jobs over the follow event log and incoming edge-list files.

Each job processes the available data, stops, and returns its stored table. Progress is
checkpointed in the output directory, so a rerun with the same directory processes only new files,
even after a crash. By default late events are never dropped; a ``lateness`` such as ``"7 days"``
drops events later than that and bounds the streaming state. Names and ages come from a snapshot of
``people`` that the first run saves to the stored table ``profiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphweft.jobs.files import WITH_LINES
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.plans.sessions import rebind_to_session
from graphweft.plans.skew import get_bounded_task_session
from graphweft.sources.archives import unpack_archive
from graphweft.sources.output import OutputWriter
from graphweft.sources.stored import VersionedTable
from graphweft.sources.tables import read_graph, read_profiles, read_table, table_path
from graphweft.sources.text_files import stream_lines
from graphweft.streaming import activity, structure
from graphweft.streaming.flow import StreamingFlow, read_events


def stream_edge_files(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    edge_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Ingest edge-list files as they arrive and return the current degrees.

    Writes the stored tables ``edges``, ``quarantine`` and ``degrees``. Without ``edge_dir``, the
    files archived in the data directory are replayed, at most half of them per micro-batch; each
    run unpacks only the files that have not been unpacked yet.
    """
    output = OutputWriter(spark, output_dir)
    if edge_dir is None:
        archive = read_table(spark, data_dir, "edge_lines")
        edge_dir = output.path("inbox")
        unpack_archive(archive, edge_dir)
        file_count = archive.select("file_name").distinct().count()
        files_per_batch = max(1, min(files_per_batch, file_count // 2))
    lines = stream_lines(spark, edge_dir, files_per_batch)
    degrees = output.stored("degrees", ["id"], structure.DEGREES_SCHEMA, bucket_by="id")
    edges = output.stored("edges")
    quarantine = output.stored("quarantine")
    flow = structure.ingest_edge_lines(lines, edges, quarantine, degrees)
    return _run_stream_and_read(flow, output, degrees)


STREAM_EDGE_FILES_SQL = f"""{WITH_LINES}
SELECT id, (SELECT count(*) FROM file_edges WHERE dst = id) AS in_degree,
       (SELECT count(*) FROM file_edges WHERE src = id) AS out_degree
FROM file_vertices
"""


def stream_degree_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lateness: str | None = None,
) -> DataFrame:
    """Track daily follower gains and losses per account in the stored table ``daily_changes``."""
    output = OutputWriter(spark, output_dir)
    table = output.stored(
        "daily_changes", ["id", "event_day"], activity.DAILY_CHANGES_SCHEMA
    )
    flow = activity.track_daily_changes(
        _read_follow_events(spark, data_dir), table, lateness
    )
    return _run_stream_and_read(flow, output, table)


STREAM_DEGREE_CHANGES_SQL = f"""{GRAPH_CTES}
SELECT dst AS id, make_timestamp(epoch_us(event_time))::DATE AS event_day,
       count(*) FILTER (kind = 'follow') AS follows,
       count(*) FILTER (kind = 'unfollow') AS unfollows, follows - unfollows AS net,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(event_time) > 3600e6) AS late
FROM changes GROUP BY id, event_day
"""


def stream_edge_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lateness: str | None = None,
) -> DataFrame:
    """Track the current state of every changed edge in the stored table ``edge_states``."""
    output = OutputWriter(spark, output_dir)
    table = output.stored("edge_states", ["src", "dst"], structure.EDGE_STATES_SCHEMA)
    flow = structure.track_edge_states(
        _read_follow_events(spark, data_dir), table, lateness
    )
    return _run_stream_and_read(flow, output, table)


STREAM_EDGE_STATE_SQL = f"""{GRAPH_CTES},
counted AS (SELECT src, dst, count(*) AS event_count FROM changes GROUP BY src, dst)
SELECT src, dst, kind = 'follow' AS active, if(kind = 'follow', weight, NULL) AS weight,
       event_time AS changed_at, event_count
FROM deciding JOIN counted USING (src, dst)
"""


def stream_trending(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 10,
    lateness: str | None = None,
) -> DataFrame:
    """Track the top accounts by new followers in ``trends``, per 1-day window sliding 6 hours."""
    output = OutputWriter(spark, output_dir)
    table = output.stored("trends", ["window_start", "place"], activity.TRENDS_SCHEMA)
    flow = activity.track_trends(
        _read_follow_events(spark, data_dir), table, count, lateness=lateness
    )
    return _run_stream_and_read(flow, output, table)


STREAM_TRENDING_SQL = f"""{GRAPH_CTES},
windowed AS (
    SELECT src, dst,
           to_timestamp((floor(epoch(event_time) / 21600) - unnest(range(4))) * 21600) AS opens
    FROM new_follows WHERE src <> dst),
gains AS (SELECT opens, dst AS id, count(DISTINCT src) AS new_followers FROM windowed GROUP BY ALL)
SELECT opens AS window_start,
       row_number() OVER (PARTITION BY opens ORDER BY new_followers DESC, id)::INT AS place,
       id, new_followers
FROM gains QUALIFY place <= 10
"""


def stream_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weight_above: int = 5,
    lateness: str | None = None,
) -> DataFrame:
    """Append an "A likes B" line to the stored table ``feed`` for each new high-weight follow."""
    output = OutputWriter(spark, output_dir)
    table = output.stored("feed", schema=activity.FEED_SCHEMA)
    profiles = _get_profiles_table(output, data_dir)
    flow = activity.build_likes_feed(
        _read_follow_events(spark, data_dir), profiles, table, weight_above, lateness
    )
    return _run_stream_and_read(flow, output, table)


STREAM_LIKES_SQL = f"""{GRAPH_CTES}
SELECT event_id, event_time, src, dst, weight,
       coalesce(s.name, 'null') || ' likes ' || coalesce(d.name, 'null') AS line
FROM new_follows LEFT JOIN profiles s ON s.id = src LEFT JOIN profiles d ON d.id = dst
WHERE weight > 5
"""


def stream_oldest_follower(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each account's oldest follower in the stored table ``oldest_followers``."""
    output = OutputWriter(spark, output_dir)
    table = output.stored("oldest_followers", ["id"], bucket_by="id")
    follows = output.stored("follows", ["src", "dst"], bucket_by="dst")
    edges = read_table(spark, data_dir, "follow_edges")
    profiles = _get_profiles_table(output, data_dir)
    flow = structure.oldest_followers(
        _read_follow_events(spark, data_dir), edges, profiles, follows, table
    )
    return _run_stream_and_read(flow, output, table)


STREAM_OLDEST_FOLLOWER_SQL = f"""{GRAPH_CTES}
SELECT dst AS id, count(*) OVER (PARTITION BY dst) AS followers,
       src AS follower_id, name AS follower_name, age AS follower_age
FROM (SELECT DISTINCT src, dst FROM changed_edges) LEFT JOIN profiles p ON p.id = src
QUALIFY row_number() OVER (PARTITION BY dst ORDER BY age DESC NULLS LAST, src) = 1
"""


def stream_follow_backs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_hours: int = 24,
    lateness: str | None = None,
) -> DataFrame:
    """Append follows reciprocated within ``within_hours`` to the stored table ``follow_backs``."""
    output = OutputWriter(spark, output_dir)
    table = output.stored("follow_backs", schema=activity.FOLLOW_BACKS_SCHEMA)
    flow = activity.detect_follow_backs(
        _read_follow_events(spark, data_dir), table, within_hours, lateness
    )
    return _run_stream_and_read(flow, output, table)


STREAM_FOLLOW_BACKS_SQL = f"""{GRAPH_CTES}
SELECT f.event_id, r.event_id AS reply_id, f.src, f.dst,
       (epoch_us(r.event_time) - epoch_us(f.event_time)) // 1000000 AS delay_seconds
FROM new_follows f JOIN new_follows r ON r.src = f.dst AND r.dst = f.src
WHERE f.src <> f.dst AND epoch_us(r.event_time) - epoch_us(f.event_time) BETWEEN 1 AND 86400e6
"""


def stream_follow_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 5,
    min_follows: int = 10,
    lateness: str | None = None,
) -> DataFrame:
    """Track per-account sessions with at least ``min_follows`` follows in the table ``bursts``."""
    output = OutputWriter(spark, output_dir)
    table = output.stored(
        "bursts", ["src", "started_at"], activity.BURSTS_SCHEMA, bucket_by="src"
    )
    activity_table = output.stored("activity", ["src", "slot", "dst"], bucket_by="src")
    events = _read_follow_events(spark, data_dir)
    flow = activity.detect_bursts(
        events, activity_table, table, gap_minutes, min_follows, lateness
    )
    return _run_stream_and_read(flow, output, table)


STREAM_FOLLOW_BURSTS_SQL = f"""{GRAPH_CTES},
gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
                  OVER (PARTITION BY src ORDER BY event_time) AS gap
    FROM new_follows),
runs AS (
    SELECT *, count(*) FILTER (gap > 300e6) OVER (PARTITION BY src ORDER BY event_time) AS run
    FROM gaps)
SELECT src, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS follows,
       count(DISTINCT dst) AS targets
FROM runs GROUP BY src, run HAVING follows >= 10
"""


def stream_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track connected components, ignoring unfollows, in the stored table ``components``."""
    session = spark
    output = OutputWriter(spark, output_dir)
    if output.stored("components", ["id"]).version is None:
        row_counts = (
            read_table(spark, data_dir, name).count()
            for name in ("people", "follow_edges")
        )
        session = get_bounded_task_session(spark, max(row_counts))
        output = OutputWriter(session, output.folder)
    table = output.stored("components", ["id"], bucket_by="id")
    members = output.stored("members", ["component", "id"], bucket_by="component")
    initial_graph = read_graph(session, data_dir)
    flow = structure.track_components(
        _read_follow_events(spark, data_dir), initial_graph, members, table
    )
    return rebind_to_session(_run_stream_and_read(flow, output, table), spark)


def _read_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "follow_events"))


def _get_profiles_table(output: OutputWriter, data_dir: str) -> VersionedTable:
    profiles = output.stored("profiles", ["id"], bucket_by="id")
    if profiles.version is None:
        profiles.replace(read_profiles(output.spark, data_dir))
    return profiles


def _run_stream_and_read(
    flow: StreamingFlow, output: OutputWriter, table: VersionedTable
) -> DataFrame:
    flow.catch_up(output.path("progress"))
    return table.read()
