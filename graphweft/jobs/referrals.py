"""Referral chain analysis: which account referred which.

The graph is expected to be acyclic but may contain cycles. The cost of a referral is its weight
(the number of days it took) plus one; a null weight defaults to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from graphweft.functions.weights import weight_plus_one
from graphweft.graph import Graph
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.operators.components import find_cycles
from graphweft.operators.edges import get_endpoints
from graphweft.operators.hops import compute_lineage_sizes
from graphweft.operators.longest_paths import longest_paths, compute_path_slack
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.sources.output import OutputWriter
from graphweft.sources.tables import read_graph, read_table

# CTEs for reachability, the accounts affected by cycles, and all paths among unaffected accounts.
_WITH_CHAINS = f"""{GRAPH_CTES},
referred AS (SELECT DISTINCT unnest([src, dst]) AS id FROM referral_edges),
accounts AS (SELECT id FROM people UNION SELECT id FROM referred),
reaches(root, id) AS (
    SELECT src, dst FROM referral_edges
    UNION SELECT root, dst FROM reaches JOIN referral_edges ON src = id),
affected AS (
    SELECT DISTINCT id FROM reaches WHERE root IN (SELECT id FROM reaches WHERE root = id)),
unaffected AS (FROM referral_edges ANTI JOIN affected ON id = dst),
chains(origin, id, cost, hops) AS (
    SELECT id, id, 0::BIGINT, 0::BIGINT FROM accounts ANTI JOIN affected USING (id)
    UNION
    SELECT origin, dst, cost + 1 + coalesce(weight, 1), hops + 1
    FROM chains JOIN unaffected ON src = id),
longest AS (
    SELECT id, max(c.cost) AS cost,
           first(origin ORDER BY c.cost DESC, c.hops, origin) AS cost_origin,
           max(c.hops) AS hops, first(origin ORDER BY c.hops DESC, origin) AS hops_origin,
           count(origin) = 0 AS cyclic
    FROM accounts LEFT JOIN chains c USING (id) GROUP BY id),
distances(root, id, hops) USING KEY (root, id) AS (
    SELECT id, id, 0 FROM accounts
    UNION ALL
    SELECT DISTINCT d.root, dst, d.hops + 1 FROM distances d JOIN referral_edges ON src = d.id
    ANTI JOIN recurring.distances known ON known.root = d.root AND known.id = dst)
"""


def longest_path_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the longest path ending at each account, by cost and by hops, and its origin.

    Both are computed in one pass and written to the ``longest_paths`` table. Accounts on or
    downstream of a cycle have no longest path and are flagged ``cyclic``; the ``cycles`` report
    counts them.
    """
    graph = read_graph(spark, data_dir, "referral_edges")
    costs = {"cost": weight_plus_one(), "hops": lit(1)}
    paths = longest_paths(graph.edges, costs, graph.ids, allow_cycles=True)
    with OutputWriter(spark, output_dir) as output:
        paths = output.table("longest_paths", paths)
        output.report("cycles", affected_vertices=paths.where("cyclic").count())
    return output.read("longest_paths")


LONGEST_PATH_REPORT_SQL = f"{_WITH_CHAINS} FROM longest"


def longest_path_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cost and origin of the highest-cost path ending at each account."""
    graph = read_graph(spark, data_dir, "referral_edges")
    return graph.longest_paths(weight_plus_one(), allow_cycles=True)


LONGEST_PATH_WEIGHTED_SQL = f"""{_WITH_CHAINS}
SELECT id, cost AS length, cost_origin AS origin, cyclic FROM longest
"""


def longest_path_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's depth in the referral graph and its most distant ancestor."""
    graph = read_graph(spark, data_dir, "referral_edges")
    return graph.longest_paths(lit(1), allow_cycles=True)


LONGEST_PATH_HOPS_SQL = f"""{_WITH_CHAINS}
SELECT id, hops AS length, hops_origin AS origin, cyclic FROM longest
"""


def critical_path_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-cost path through each account and its slack against the critical path."""
    return compute_path_slack(
        read_table(spark, data_dir, "referral_edges"), weight_plus_one()
    )


CRITICAL_PATH_SLACK_SQL = f"""{_WITH_CHAINS},
onward AS (SELECT origin AS id, max(cost) AS cost_from FROM chains GROUP BY origin)
SELECT id, cost AS cost_to, cost_from, max(cost) OVER () - cost - cost_from AS slack
FROM longest JOIN onward USING (id) SEMI JOIN referred USING (id)
"""


def referral_cycles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the accounts on or downstream of a referral cycle; an acyclic graph returns no rows.

    Edges that are part of a cycle are written to the ``cycle_edges`` table.
    """
    affected_vertices, cycle_edges = find_cycles(
        read_table(spark, data_dir, "referral_edges")
    )
    OutputWriter(spark, output_dir).table("cycle_edges", cycle_edges)
    return affected_vertices


REFERRAL_CYCLES_SQL = f"""{_WITH_CHAINS},
cycles AS (
    SELECT a.root AS id, min(a.id) AS cycle_id, count(*) AS cycle_size
    FROM reaches a JOIN reaches b ON a.id = b.root AND b.id = a.root GROUP BY a.root)
SELECT id, cycle_id IS NOT NULL AS on_cycle, cycle_id, cycle_size
FROM affected LEFT JOIN cycles USING (id)
"""


def referral_downline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's direct referrals, descendants (downline) and ancestors (upline)."""
    return compute_lineage_sizes(read_table(spark, data_dir, "referral_edges"))


REFERRAL_DOWNLINE_SQL = f"""{_WITH_CHAINS},
below AS (
    SELECT root AS id, count(*) FILTER (hops = 1) AS direct, count(*) - 1 AS downline,
           max(hops) AS depth
    FROM distances GROUP BY root),
above AS (SELECT id, count(*) - 1 AS upline FROM distances GROUP BY id)
SELECT id, direct, downline, upline, depth FROM referred JOIN below USING (id) JOIN above USING (id)
"""


def pregel_oldest_upstream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the oldest person among each account and its ancestors, using Pregel.

    Ties are broken by fewest hops, then smallest id. A message is sent only if it improves the
    recipient's value, so the run also converges on cyclic graphs. The ``run`` report records the
    number of supersteps.
    """
    initial_value = expr(
        "if(age IS NULL, NULL, named_struct('youth', -bigint(age), 'hops', 0, 'id', id))"
    )
    initial_graph = read_graph(spark, data_dir, "referral_edges").project_vertices(
        oldest=initial_value
    )
    candidate = col("src.oldest").withField("hops", col("src.oldest.hops") + 1)
    result = initial_graph.pregel(
        to_dst=when(
            col("dst.oldest").isNull() | (candidate < col("dst.oldest")), candidate
        ),
        merge=F.min("msg"),
        update={"oldest": col("msg")},
    )
    OutputWriter(spark, output_dir).report(
        "run", steps=result.steps, converged=result.converged
    )
    return result.state.selectExpr(
        "id",
        "oldest.id AS oldest_id",
        "int(-oldest.youth) AS oldest_age",
        "oldest.hops",
    )


PREGEL_OLDEST_UPSTREAM_SQL = f"""{_WITH_CHAINS},
oldest AS (
    SELECT d.id, root AS oldest_id, age AS oldest_age, hops
    FROM distances d JOIN profiles p ON p.id = root WHERE age IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY age DESC, hops, root) = 1)
FROM accounts LEFT JOIN oldest USING (id)
"""


def pregel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum age among each account and its descendants, using Pregel."""
    initial_graph = read_graph(spark, data_dir, "referral_edges").project_vertices(
        youngest=col("age")
    )
    result = initial_graph.pregel(
        to_src=expr("if(src.youngest <= dst.youngest, NULL, dst.youngest)"),
        merge=F.min("msg"),
        update={"youngest": col("msg")},
        active_direction="in",
    )
    return result.state.select("id", "youngest")


PREGEL_SQL = f"""{_WITH_CHAINS}
SELECT root AS id, min(age) AS youngest FROM distances LEFT JOIN profiles USING (id) GROUP BY root
"""


def pregel_directions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate the minimum id over the referral graph, once for each Pregel active direction.

    Each edge sends the smaller of its endpoint labels to the other endpoint. After the first
    superstep, an edge is active only if its destination (``in``), its source (``out``), ``either``
    or ``both`` received a message in the previous superstep. The ``against`` run uses ``in`` but
    sends no messages to destinations, so it labels each account with the smallest id reachable
    from it. ``messages`` is the total number of messages an account received and ``last_round`` is
    the last superstep in which it received one. Each run writes a report under ``runs``.
    """
    edges = read_table(spark, data_dir, "referral_edges").select("src", "dst")
    initial_vertices = get_endpoints(edges).selectExpr(
        "id", "id AS label", "0L AS messages", "0 AS last_round"
    )
    initial_graph = Graph(materialize(initial_vertices), edges)
    send_to_src = {"to_src": expr("if(dst.label < src.label, dst.label, NULL)")}
    send_to_both = send_to_src | {
        "to_dst": expr("if(src.label < dst.label, src.label, NULL)")
    }
    run_configs = {"against": send_to_src | {"active_direction": "in"}}
    run_configs |= {
        direction: send_to_both | {"active_direction": direction}
        for direction in ("in", "out", "either", "both")
    }
    merge = struct(F.min("msg").alias("least"), count("*").alias("count"))
    update = {
        "label": col("msg.least"),
        "messages": expr("messages + msg.count"),
        "last_round": col("step_no"),
    }
    states = []
    with OutputWriter(spark, output_dir) as output:
        for name, config in run_configs.items():
            result = initial_graph.pregel(merge=merge, update=update, **config)
            output.report(
                f"runs/{name}", steps=result.steps, converged=result.converged
            )
            states.append(
                result.state.select(lit(name).alias("run"), *initial_vertices.columns)
            )
    return union_by_name(states)
