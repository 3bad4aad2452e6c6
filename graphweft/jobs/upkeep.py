"""Maintenance jobs for stored graphs: building, auditing, merging changes and purging accounts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from graphweft.errors import ValidationError
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.operators import changes, integrity
from graphweft.operators.degrees import dense_degree_table
from graphweft.operators.edges import merge_parallel, join_endpoints
from graphweft.operators.history import get_edges_as_of, build_validity_periods
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.skew import salted_lookup_join
from graphweft.sources.generators import generate_lognormal
from graphweft.sources.output import OutputWriter
from graphweft.sources.tables import read_profiles, read_table

_LAST_UPDATES_SQL = """
last_updates AS (
    FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1)
"""


def graph_from_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a consistent graph from the raw tables and store it as ``vertices`` and ``edges``.

    Each vertex records its number of ``source_rows`` and whether they were ``conflicting``. The
    written tables are read back and validated, and the stored vertices are returned. A rerun
    overwrites the graph. The vertices are written last, with the same version as the edges, so
    reading both tables as of the vertices' version always gives a snapshot from a single run.
    """
    output = OutputWriter(spark, output_dir)
    vertices_table = output.stored("vertices")
    edges_table = output.stored("edges")
    edges = read_table(spark, data_dir, "follow_edges")
    edges_table.replace(edges)
    vertices = integrity.audit_vertices(read_table(spark, data_dir, "people"), edges)
    vertices_table.replace(vertices, edges_table.version)
    vertices = vertices_table.read()
    integrity.validate_graph(vertices, edges_table.read())
    return vertices


GRAPH_FROM_TABLES_SQL = f"""{GRAPH_CTES}
SELECT v.*, count(p.id) AS source_rows,
       bool_or(p.name IS DISTINCT FROM v.name OR p.age IS DISTINCT FROM v.age) AS conflicting
FROM vertices v LEFT JOIN people p ON p.id = v.id GROUP BY ALL
"""


def lognormal_graph(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    vertex_count: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate a random graph with log-normal out-degrees for testing jobs at a given scale.

    ``vertex_count`` defaults to the number of distinct ids in ``people``. Writes the ``vertices``
    and ``edges`` tables and returns the degrees computed from the written data.
    """
    if vertex_count is None:
        vertex_count = (
            read_table(spark, data_dir, "people").select("id").distinct().count()
        )
    graph = generate_lognormal(spark, vertex_count, seed)
    with OutputWriter(spark, output_dir) as output:
        output.table("vertices", graph.vertices)
        output.table("edges", graph.edges)
    degrees = dense_degree_table(
        output.read("edges"), output.read("vertices").select("id")
    )
    return degrees.select("id", "out_degree", "in_degree")


def graph_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the violations of each data quality check in the raw vertex and edge tables.

    The violating ids and rows are written to ``offenders``, partitioned by check.
    """
    people, edges = (
        read_table(spark, data_dir, name) for name in ("people", "follow_edges")
    )
    violations = integrity.find_violations(people, edges)
    return integrity.count_violations(
        OutputWriter(spark, output_dir).table("offenders", violations, "check_name")
    )


GRAPH_INTEGRITY_AUDIT_SQL = f"""{GRAPH_CTES},
unlisted AS (SELECT id FROM vertices ANTI JOIN people USING (id))
SELECT 'repeated_ids' AS check_name, count(*) AS found
FROM (SELECT id FROM people GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'conflicting_ids', count(*)
          FROM (SELECT id FROM (SELECT DISTINCT * FROM people) GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'incomplete_rows', count(*) FROM people WHERE name IS NULL OR age IS NULL
UNION ALL SELECT 'isolated_ids', count(*) FROM degrees WHERE in_degree + out_degree = 0
UNION ALL SELECT 'unlisted_ids', count(*) FROM unlisted
UNION ALL SELECT 'dangling_edges', count(*) FROM follow_edges
          WHERE src IN (FROM unlisted) OR dst IN (FROM unlisted)
UNION ALL SELECT 'self_loops', count(*) FROM follow_edges WHERE src = dst
UNION ALL SELECT 'parallel_edges', count(*) - count(DISTINCT (src, dst)) FROM follow_edges
UNION ALL SELECT 'null_weights', count(*) FROM follow_edges WHERE weight IS NULL
UNION ALL SELECT 'negative_weights', count(*) FROM follow_edges WHERE weight < 0
"""


def merge_parallel_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate follows into one weighted edge per ``(src, dst)`` and write the ``edges`` table."""
    merged = merge_parallel(read_table(spark, data_dir, "follow_edges"))
    return OutputWriter(spark, output_dir).table("edges", merged)


MERGE_PARALLEL_EDGES_SQL = """
SELECT src, dst, count(*) AS edges, sum(weight)::BIGINT AS total_weight,
       min(weight) AS min_weight, max(weight) AS max_weight
FROM follow_edges GROUP BY src, dst
"""


def profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the profile change log into the stored table ``profiles``.

    The table is initialized from ``people`` if it does not exist. Only changed records are
    written, as one new version, and the merge is idempotent. Returns the non-deleted accounts with
    a status of ``kept``, ``updated`` or ``inserted``.
    """
    profiles_table = OutputWriter(spark, output_dir).stored("profiles", ["id"])
    if profiles_table.version is None:
        profiles_table.replace(
            changes.to_profile_records(read_profiles(spark, data_dir))
        )
    updates = read_table(spark, data_dir, "profile_updates")
    profiles_table.upsert(
        changes.get_changed_profile_records(profiles_table.read(), updates)
    )
    return changes.get_current_profiles(profiles_table.read())


PROFILE_UPSERT_SQL = f"""{GRAPH_CTES}, {_LAST_UPDATES_SQL}
SELECT id, name, age, if(id IN (SELECT id FROM people), 'updated', 'inserted') AS status, updated_at
FROM last_updates WHERE NOT deleted
UNION ALL SELECT id, name, age, 'kept', NULL FROM profiles ANTI JOIN last_updates USING (id)
"""


def follow_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the log of follow and unfollow events into the stored table ``edges``.

    The table is initialized from ``follow_edges`` if it does not exist. Only changed pairs are
    written, as one new version, and the merge is idempotent.
    """
    edges_table = OutputWriter(spark, output_dir).stored("edges", ["src", "dst"])
    events = read_table(spark, data_dir, "follow_events")
    changes.merge_events(
        edges_table, lambda: read_table(spark, data_dir, "follow_edges"), events
    )
    return changes.get_current_edges(edges_table.read())


FOLLOW_CHANGES_MERGE_SQL = f"{GRAPH_CTES} FROM changed_edges"


def follow_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Write the validity periods of each follow to the ``history`` table.

    The ``pairs`` table is derived solely from ``history`` and holds the follows active at
    ``as_of``, an ISO 8601 timestamp that is interpreted as UTC unless it includes an offset.
    ``as_of`` defaults to the current time.
    """
    as_of_time = datetime.fromisoformat(as_of) if as_of else datetime.now(UTC)
    edges, events = (
        read_table(spark, data_dir, f"follow_{suffix}")
        for suffix in ("edges", "events")
    )
    with OutputWriter(spark, output_dir) as output:
        history = output.table("history", build_validity_periods(edges, events))
        output.table(
            "pairs",
            get_edges_as_of(
                history, as_of_time.replace(tzinfo=as_of_time.tzinfo or UTC)
            ),
        )
    return output.read("history")


FOLLOW_HISTORY_SQL = f"""{GRAPH_CTES},
log AS (
    SELECT src, dst, event_time, event_id, kind = 'follow' AS opens FROM changes
    UNION SELECT src, dst, NULL, NULL, true FROM follow_edges),
turns AS (
    FROM log WINDOW pair AS (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id)
    QUALIFY opens <> lag(opens, 1, false) OVER pair)
SELECT src, dst, (count(*) FILTER (opens) OVER pair)::INT AS period_no, event_time AS valid_from,
       lead(event_time) OVER pair AS valid_to
FROM turns WINDOW pair AS (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id)
QUALIFY opens
"""


def purge_deleted_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the vertex table and both edge tables with deleted accounts removed.

    An account counts as deleted if its latest profile update is a delete. The copies are validated
    to contain no deleted accounts. Returns one audit row per deleted account with the number of
    rows removed from each table.
    """
    latest_updates = changes.get_latest_profile_updates(
        read_table(spark, data_dir, "profile_updates")
    )
    deleted_accounts = materialize(
        latest_updates.where("deleted").selectExpr("id", "updated_at AS closed_at")
    )
    people, follows, referrals = (
        read_table(spark, data_dir, name)
        for name in ("people", "follow_edges", "referral_edges")
    )

    def purge_edges(edges: DataFrame) -> DataFrame:
        return join_endpoints(
            edges, deleted_accounts.select("id"), how="left_anti"
        ).select(*edges.columns)

    with OutputWriter(spark, output_dir) as output:
        remaining_counts = _count_rows_per_account(
            output.table(
                "people",
                salted_lookup_join(people, deleted_accounts, "id", "left_anti"),
            ),
            output.table("follow_edges", purge_edges(follows)),
            output.table("referral_edges", purge_edges(referrals)),
        )
        if unpurged_count := remaining_counts.join(
            deleted_accounts, "id", "left_semi"
        ).count():
            raise ValidationError(
                f"{unpurged_count} closed accounts remain in the purged tables"
            )
    removed_counts = _count_rows_per_account(people, follows, referrals).join(
        deleted_accounts, "id", "left_semi"
    )
    return deleted_accounts.join(removed_counts, "id", "left").fillna(0)


PURGE_DELETED_ACCOUNTS_SQL = f"""WITH {_LAST_UPDATES_SQL},
follow_ends AS (SELECT unnest(list_distinct([src, dst])) AS id FROM follow_edges),
referral_ends AS (SELECT unnest(list_distinct([src, dst])) AS id FROM referral_edges)
SELECT id, updated_at AS closed_at,
       (SELECT count(*) FROM people p WHERE p.id = u.id) AS people_rows,
       (SELECT count(*) FROM follow_ends e WHERE e.id = u.id) AS follow_rows,
       (SELECT count(*) FROM referral_ends e WHERE e.id = u.id) AS referral_rows
FROM last_updates u WHERE deleted
"""


def _count_rows_per_account(
    people: DataFrame, follows: DataFrame, referrals: DataFrame
) -> DataFrame:
    endpoints_expr = "stack(2, src, nullif(dst, src)) AS id"
    account_refs = union_by_name(
        [
            people.selectExpr("id", "true AS people_rows"),
            follows.selectExpr(endpoints_expr, "true AS follow_rows"),
            referrals.selectExpr(endpoints_expr, "true AS referral_rows"),
        ]
    )
    return account_refs.groupBy("id").agg(
        *(count(name).alias(name) for name in account_refs.columns[1:])
    )
