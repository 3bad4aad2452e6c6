"""Centrality and influence jobs: PageRank variants, HITS and influence propagation."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from graphweft.functions.people import age_decade
from graphweft.functions.weights import weight_or_one
from graphweft.graph import Graph
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.operators.changes import get_current_edges, merge_events
from graphweft.operators.edges import get_endpoints
from graphweft.operators.hits import hits
from graphweft.operators.influence import select_best_seeds, simulate_threshold_cascade
from graphweft.operators.pagerank import (
    ResumablePageRank,
    personalized_ranks,
    refresh_ranks,
    normalize_ranks,
    compute_unscaled_ranks,
)
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.ordering import add_row_numbers, top_per_group
from graphweft.sources.output import OutputWriter
from graphweft.sources.tables import (
    read_graph,
    read_landmarks,
    read_profiles,
    read_table,
    with_profiles,
)

# Delta-based PageRank: compute the deltas per iteration, then sum and normalize them into ranks.
RANKS_SQL = """
shares AS (SELECT src, dst, sum(weight) OVER (PARTITION BY src) / weight AS divisor FROM {edges}),
deltas(id, delta, step) AS (
    SELECT id, 0.15::DOUBLE, 0 FROM {vertices}
    UNION ALL
    SELECT dst, 0.85 * sum(delta / divisor), step + 1
    FROM deltas JOIN shares ON id = src WHERE delta > {tolerance} GROUP BY dst, step),
ranks AS (SELECT id, sum(delta) / avg(sum(delta)) OVER () AS rank FROM deltas GROUP BY id)
"""

_UNWEIGHTED = "(SELECT src, dst, 1 AS weight FROM follow_edges)"
_FINE_RANKS_SQL = RANKS_SQL.format(
    vertices="vertices", edges=_UNWEIGHTED, tolerance=0.0001
)
_COARSE_RANKS_SQL = RANKS_SQL.format(
    vertices="vertices", edges=_UNWEIGHTED, tolerance=0.001
)


def pagerank_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Rank all accounts by descending PageRank and include their degrees.

    The ``ranks`` table is written sorted by ``place``. The ``in_degrees`` and ``out_degrees``
    tables exclude accounts whose respective degree is zero.
    """
    graph = read_graph(spark, data_dir)
    degrees = materialize(graph.degree_table)
    with OutputWriter(spark, output_dir) as writer:
        for degree_col in ("in_degree", "out_degree"):
            writer.table(
                f"{degree_col}s",
                degrees.where(col(degree_col) > 0).select("id", degree_col),
            )
        ranks = normalize_ranks(compute_unscaled_ranks(degrees, graph.edges, tolerance))
        ranked = add_row_numbers(
            _with_rounded_rank(ranks.join(degrees, "id")), _rank_sort_order()
        )
        writer.table(
            "ranks", ranked.select("id", "rank", "place", "in_degree", "out_degree")
        )
    return writer.read("ranks")


PAGERANK_REPORT_SQL = f"""{GRAPH_CTES}, {_FINE_RANKS_SQL}
SELECT id, rank, row_number() OVER (ORDER BY round(rank, 6) DESC, id) AS place,
       in_degree, out_degree
FROM ranks JOIN degrees USING (id)
"""


def pagerank(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Compute every account's PageRank, normalized to a mean of 1."""
    return read_graph(spark, data_dir).pagerank(tolerance)


PAGERANK_SQL = f"{GRAPH_CTES}, {_COARSE_RANKS_SQL} FROM ranks"


def pagerank_sorted(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.0001
) -> DataFrame:
    """Return every account's PageRank in descending order."""
    ranks = _with_rounded_rank(read_graph(spark, data_dir).pagerank(tolerance))
    return ranks.orderBy(*_rank_sort_order()).drop("rounded")


PAGERANK_SORTED_SQL = (
    f"{GRAPH_CTES}, {_FINE_RANKS_SQL} FROM ranks ORDER BY round(rank, 6) DESC, id"
)


def pagerank_named(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Join PageRank to names. Accounts without a profile propagate rank but are not returned."""
    ranks = read_graph(spark, data_dir).pagerank(tolerance)
    return ranks.join(read_profiles(spark, data_dir), "id").select("id", "name", "rank")


PAGERANK_NAMED_SQL = f"""{GRAPH_CTES}, {_COARSE_RANKS_SQL}
SELECT id, name, rank FROM ranks JOIN profiles USING (id)
"""


def weighted_pagerank(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Compute weighted PageRank, distributing rank in proportion to edge weight."""
    return read_graph(spark, data_dir).pagerank(tolerance, weight=weight_or_one())


_WEIGHTED = "(SELECT src, dst, cost AS weight FROM costed WHERE cost > 0)"

WEIGHTED_PAGERANK_SQL = f"""{GRAPH_CTES},
{RANKS_SQL.format(vertices="vertices", edges=_WEIGHTED, tolerance=0.001)} FROM ranks
"""


def pagerank_restartable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = 0.001,
    pause_after: int = 10,
) -> DataFrame:
    """Run resumable PageRank and return its convergence log.

    A new run stops after iteration ``pause_after`` and then resumes from its checkpoint alone,
    just as an interrupted run does when the job is rerun with the same output directory. The
    results are written to the stored ``ranks`` and ``log`` tables.
    """
    writer = OutputWriter(spark, output_dir)
    initial_run = ResumablePageRank(spark, writer.path("run"))
    if not initial_run.started:
        graph = read_graph(spark, data_dir)
        initial_run.start(graph.ids, graph.edges, tolerance)
        initial_run.advance(stop_after=pause_after)
    resumed_run = ResumablePageRank(spark, writer.path("run"))
    resumed_run.advance()
    writer.stored("ranks").replace(resumed_run.ranks())
    writer.stored("log").replace(resumed_run.log())
    return writer.stored("log").read()


PAGERANK_RESTARTABLE_SQL = f"""{GRAPH_CTES}, {_COARSE_RANKS_SQL}
SELECT step + 1 AS round_no, count(DISTINCT src) AS senders, count(*) AS messages,
       0.85 * sum(delta / divisor) AS added
FROM deltas JOIN shares ON id = src WHERE delta > 0.001 GROUP BY step
"""


def pagerank_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = 0.001,
) -> DataFrame:
    """Incrementally update the stored ranks with follow events, avoiding a full recompute.

    The stored ``ranks`` table holds unscaled ranks; if it is missing, it is initialized from the
    graph before the events. The events are merged into the stored ``edges`` table, so later runs
    need only their new events. With the default tolerance, every returned rank is within 1.4% of
    its fully converged value. ``is_new`` flags accounts that appear only in the events.
    """
    graph = read_graph(spark, data_dir)
    writer = OutputWriter(spark, output_dir)
    rank_table = writer.stored("ranks")
    edge_table = writer.stored("edges", ["src", "dst"])
    if rank_table.version is None:
        rank_table.replace(
            compute_unscaled_ranks(
                materialize(graph.degree_table), graph.edges, tolerance
            )
        )
    merge_events(
        edge_table, lambda: graph.edges, read_table(spark, data_dir, "follow_events")
    )
    edges = materialize(get_current_edges(edge_table.read()).select("src", "dst"))
    all_ids = union_by_name(
        [graph.ids.withColumn("known", lit(True)), get_endpoints(edges)]
    )
    accounts = materialize(
        all_ids.groupBy("id").agg((F.count("known") == 0).alias("is_new"))
    )
    rank_table.replace(
        refresh_ranks(rank_table.read(), accounts.select("id"), edges, tolerance)
    )
    return normalize_ranks(rank_table.read()).join(accounts, "id")


def personalized_pagerank(
    spark: SparkSession, data_dir: str, *, error: float = 0.01
) -> DataFrame:
    """Compute personalized PageRank per topic, using the topic's landmarks as the restart set."""
    graph = read_graph(spark, data_dir)
    sources = read_landmarks(spark, data_dir, graph).where("topic IS NOT NULL")
    return personalized_ranks(graph.edges, sources, error)


def subgraph_top_ranked(
    spark: SparkSession,
    data_dir: str,
    *,
    min_age: int = 30,
    count: int = 10,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return the top accounts per age band by PageRank on the subgraph with ``age >= min_age``."""
    full_graph = read_graph(spark, data_dir)
    vertices = materialize(read_profiles(spark, data_dir).where(col("age") >= min_age))
    ranks = Graph(vertices, materialize(full_graph.edges_between(vertices))).pagerank(
        tolerance
    )
    with_bands = vertices.join(ranks, "id").withColumn("band", age_decade(col("age")))
    top_accounts = top_per_group(
        _with_rounded_rank(with_bands), ["band"], _rank_sort_order(), count
    )
    return top_accounts.select("band", "place", "id", "name", "rank")


_SENIORS = "(FROM vertices WHERE age >= 30)"
_AMONG_THEM = (
    "(SELECT src, dst, 1 AS weight FROM triplets WHERE src_age >= 30 AND dst_age >= 30)"
)

SUBGRAPH_TOP_RANKED_SQL = f"""{GRAPH_CTES},
{RANKS_SQL.format(vertices=_SENIORS, edges=_AMONG_THEM, tolerance=0.001)}
SELECT age // 10 * 10 AS band,
       row_number() OVER (PARTITION BY age // 10 ORDER BY round(rank, 6) DESC, id)::INT AS place,
       id, name, rank
FROM ranks JOIN vertices USING (id) QUALIFY place <= 10
"""


def hubs_and_authorities(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Compute each account's HITS hub and authority scores."""
    graph = read_graph(spark, data_dir)
    return hits(graph.ids, graph.edges, iterations)


def influence_cascade(
    spark: SparkSession, data_dir: str, *, threshold: Fraction = Fraction(1, 3)
) -> DataFrame:
    """Simulate a threshold cascade seeded by the landmarks and return who adopts and when."""
    graph = read_graph(spark, data_dir)
    seeds = read_landmarks(spark, data_dir, graph).select("id").distinct()
    return simulate_threshold_cascade(graph.edges, seeds, threshold)


def influence_maximization(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 20,
    error: float = 0.35,
    seed: int = 0,
) -> DataFrame:
    """Select seed accounts to maximize the expected influence spread.

    ``gain`` is each seed's expected marginal gain in adopters, given the seeds selected before it,
    and ``adopters`` is the running total. The standard error of a gain is at most
    ``error * sqrt(gain)``.
    """
    graph = read_graph(spark, data_dir)
    seed_accounts = select_best_seeds(
        materialize(graph.ids), graph.edges, count, error, seed
    )
    return with_profiles(seed_accounts, data_dir).select(
        "place", "id", "name", "gain", "adopters"
    )


def _with_rounded_rank(ranks: DataFrame) -> DataFrame:
    """Add the rank rounded to six decimals, so sorting does not depend on summation order.

    The value is precomputed as a column because a sort would otherwise re-evaluate the rounding
    each time it compares two tied rows.
    """
    return ranks.withColumn("rounded", F.round("rank", 6))


def _rank_sort_order() -> list[Column]:
    return [desc("rounded"), col("id")]
