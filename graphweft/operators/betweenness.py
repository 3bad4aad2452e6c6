"""Approximate betweenness centrality from a sample of shortest-path searches.

Each random pair is searched with a bidirectional BFS that always expands the cheaper side (Borassi
and Natale). In a social graph the two sides meet after visiting about the square root of the edge
count, and the sample size depends on the error bound, not on the graph. If almost no pair is
connected, single-source searches are used instead (Brandes). In both cases, credit is then
propagated backward along the shortest paths found.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, least, lit, when

from graphweft.functions.randomness import uniform_int, seeded_hash, uniform
from graphweft.operators.degrees import degree_table
from graphweft.operators.edges import add_reverse_edges, links
from graphweft.plans.checkpoints import checkpoint, cut_plan, materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.iteration import PartitionedEdges, any_row, pinned_edges
from graphweft.plans.ordering import min_per_key, top_rows
from graphweft.plans.skew import HotKeys, with_group_sums

_Z_SCORE = 4
_LOW_CONNECTIVITY_THRESHOLD = 0.01

# A side with at most this many frontier edges is expanded regardless of the other side's cost.
_CHEAP_EXPANSION_THRESHOLD = 128

_VISIT_KEYS = ["id", "search", "forward"]
_SIDE_FILTERS = {"out": "forward", "in": "NOT forward"}
_SIDES_MET_CONDITION = "out_hops + in_hops IS NOT NULL"


def estimate_betweenness(
    ids: DataFrame, edges: DataFrame, error: float, total_error: float, seed: int = 0
) -> DataFrame:
    """Return ``(id, betweenness)``, the mean fraction of other pairs' shortest paths via each id.

    At four standard errors, each value is within ``error`` and their sum is within the relative
    error ``total_error``. The sample size is derived from these bounds and the observed variance.
    An ``error`` of 0 searches from every vertex. A vertex on no such path gets 0.
    """
    estimator = _BetweennessEstimator(edges, seed)
    if error and estimator.sources:
        paths = estimator.within(error, total_error)
    else:
        paths = estimator.from_sources(estimator.sources)
    num_others = ids.count() - 1
    normalized = coalesce("paths", lit(0.0)) / float(
        max(1, num_others * (num_others - 1))
    )
    betweenness = least(normalized, lit(1.0)).alias("betweenness")
    return ids.join(paths, "id", "left").select("id", betweenness)


class _BetweennessEstimator:
    """Estimates each id's fraction of shortest paths, summed over all pairs, as ``paths``."""

    def __init__(self, edges: DataFrame, seed: int) -> None:
        self.seed = seed
        distinct_edges = materialize(links(edges))
        degrees = materialize(degree_table(distinct_edges))
        fan_out_expr = "stack(2, true, out_degree, false, in_degree) AS (forward, fan)"
        self._fans = degrees.selectExpr("id", fan_out_expr).where("fan > 0")
        bidirectional = add_reverse_edges(distinct_edges)
        self._hot = HotKeys.of(bidirectional, "src")
        with_degrees = self._hot.join(
            bidirectional, degrees.withColumnRenamed("id", "dst"), "dst"
        )
        next_fan_out_expr = "if(forward, out_degree, in_degree) AS next_fan"
        self._lanes = with_degrees.selectExpr(*bidirectional.columns, next_fan_out_expr)
        endpoint_counts = self._fans.selectExpr(
            "count_if(forward)", "count_if(NOT forward)"
        )
        self.sources, self.targets = endpoint_counts.first()

    def within(self, error: float, total_error: float) -> DataFrame:
        """Estimate with enough pairs for ``error``, resampling if ``total_error`` needs more."""
        num_pairs = math.ceil((_Z_SCORE * 0.5 / error) ** 2)
        paths, stats = self.between_pairs(num_pairs)
        relative_variance = stats.square / stats.mean**2 - 1 if stats.any else num_pairs
        required_samples = math.ceil(relative_variance * (_Z_SCORE / total_error) ** 2)
        if required_samples <= num_pairs:
            return paths
        if stats.any < _LOW_CONNECTIVITY_THRESHOLD:
            return self.from_sources(required_samples)
        return self.between_pairs(required_samples)[0]

    def from_sources(self, num_sources: int) -> DataFrame:
        """Estimate from about ``num_sources`` sources. The result is exact if all are sampled."""
        fraction = min(1.0, num_sources / self.sources) if self.sources else 1.0
        sources = self._fans.where(
            col("forward") & (uniform(self.seed, "id") < fraction)
        )
        path_edges, _ = self._search(
            sources.withColumn("search", col("id")), two_sided=False
        )
        targets = path_edges.groupBy(_VISIT_KEYS).agg(
            expr("1 / sum(paths) flow"), expr("0D credit")
        )
        return _accumulate_path_credit(path_edges, targets, 1 / fraction)

    def between_pairs(self, num_pairs: int) -> tuple[DataFrame, Row]:
        """Return the estimate from ``num_pairs`` pairs and statistics on intermediate vertices.

        ``any`` is the fraction of pairs with an intermediate vertex. ``mean`` and ``square`` are
        the mean and mean square of the number of intermediate vertices on a pair's shortest path.
        """
        path_edges, meetings = self._search(
            self._random_pairs(num_pairs), two_sided=True
        )
        meetings = meetings.selectExpr(
            "*",
            "struct(out_hops + in_hops AS length, out_hops AS position) AS layer",
            "out_paths * in_paths AS paths",
        )
        # The sides may overlap in two BFS layers; keep one layer that all shortest paths cross.
        layers = meetings.groupBy("search", "layer").agg(
            F.sum("paths").alias("all_paths")
        )
        first_layer = min_per_key(layers, "search")
        midpoints = checkpoint(
            meetings.join(first_layer, ["search", "layer"]).select("*", "layer.*")
        )
        flows = midpoints.selectExpr(
            "*", "explode(array(true, false)) AS forward"
        ).selectExpr(
            *_VISIT_KEYS,
            "if(forward, in_paths, out_paths) / all_paths AS flow",
            "if(forward AND position BETWEEN 1 AND length - 1, paths / all_paths, 0D) AS credit",
        )
        lengths = midpoints.where("length > 1").select("search", "length").distinct()
        stats = lengths.selectExpr(
            f"count(*) / {num_pairs} AS any",
            f"sum(length - 1) / {num_pairs} AS mean",
            f"sum(pow(length - 1, 2)) / {num_pairs} AS square",
        )
        return (
            _accumulate_path_credit(
                path_edges, flows, self.sources * self.targets / num_pairs
            ),
            stats.first(),
        )

    def _random_pairs(self, num_pairs: int) -> DataFrame:
        num_sources = min(num_pairs, self.sources)
        num_targets = min(num_pairs, self.targets)
        random_order = [seeded_hash(self.seed, "id", "forward")]
        sampled = union_by_name(
            top_rows(self._fans.where(side), random_order, num_pairs)
            for side in ("forward", "NOT forward")
        )
        search_id = col("search")
        offset = uniform_int(num_targets, self.seed, floor(search_id / num_sources))
        row_number = (
            when(col("forward"), search_id % num_sources).otherwise(
                (search_id + offset) % num_targets
            )
            + 1
        )
        sides = self._fans.sparkSession.range(num_pairs).selectExpr(
            "id AS search", "explode(array(true, false)) AS forward"
        )
        endpoints = (
            sides.withColumn("place", row_number)
            .join(sampled, ["forward", "place"])
            .drop("place")
        )
        return checkpoint(endpoints)

    def _search(
        self, endpoints: DataFrame, two_sided: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Run all searches together and return the shortest-path edges and the meeting points.

        ``visited`` has one row per search and vertex, with the ``hops``, shortest ``paths`` and
        unexplored edges (``fan``) of the forward side (``out``, from the source) and the backward
        side (``in``, from the target). A search is dropped once its sides meet or it cannot expand.
        """
        initial_state = checkpoint(
            _merged(
                _pivot_by_side(endpoints.selectExpr("*", "0 AS hops", "1D AS paths"))
            )
        )
        path_edges, meetings = [], []
        with pinned_edges(
            self._lanes, lanes=["forward"], hot=self._hot, load=2
        ) as partitioned_edges:

            def step(visited: DataFrame) -> DataFrame:
                meetings.append(visited.where(_SIDES_MET_CONDITION))
                active = cut_plan(_filter_active_searches(visited, two_sided))
                path_edges.append(
                    checkpoint(_expand_frontier(partitioned_edges, active))
                )
                fan_out_resets = {
                    f"{side}_fan": expr(f"if(grow_{side}, 0, {side}_fan)")
                    for side in _SIDE_FILTERS
                }
                return _merged(
                    union_by_name(
                        [
                            _pivot_by_side(path_edges[-1]),
                            active.withColumns(fan_out_resets),
                        ]
                    )
                )

            has_active_searches = any_row("true")
            partitioned_edges.iterate(
                initial_state,
                step,
                unfinished=has_active_searches,
                stride=1,
                joins_itself=True,
                keep_states=True,
            )
        return partitioned_edges.hand_back(union_by_name(path_edges)), materialize(
            partitioned_edges.hand_back(union_by_name(meetings))
        )


def _expand_frontier(
    partitioned_edges: PartitionedEdges, active: DataFrame
) -> DataFrame:
    """Return the edges from each expanding side's frontier to vertices it has not visited."""
    visited = active.selectExpr(
        "id",
        "search",
        """stack(2, true, out_hops, out_paths, out_fan, grow_out,
                    false, in_hops, in_paths, in_fan, grow_in)
           AS (forward, hops, paths, fan, grows)""",
    ).where("hops IS NOT NULL")
    messages = partitioned_edges.leaving(visited.where("grows AND fan > 0")).selectExpr(
        "dst AS id",
        "search",
        "forward",
        "id AS parent",
        "hops + 1 AS hops",
        "paths",
        "next_fan AS fan",
    )
    return messages.join(visited, _VISIT_KEYS, "left_anti")


def _pivot_by_side(visits: DataFrame) -> DataFrame:
    side_columns = [
        f"if({condition}, {name}, NULL) AS {side}_{name}"
        for side, condition in _SIDE_FILTERS.items()
        for name in ("hops", "paths", "fan")
    ]
    return visits.selectExpr("id", "search", *side_columns)


def _merged(visits: DataFrame) -> DataFrame:
    aggregates = [
        expr(f"{agg_func}({side}_{name}) AS {side}_{name}")
        for side in _SIDE_FILTERS
        for name, agg_func in (("hops", "min"), ("paths", "sum"), ("fan", "max"))
    ]
    return visits.groupBy("id", "search").agg(*aggregates)


def _filter_active_searches(visited: DataFrame, two_sided: bool) -> DataFrame:
    """Keep the searches that can continue and flag the sides that are cheap enough to expand."""
    costs = with_group_sums(
        visited,
        "search",
        member="id",
        ahead=col("out_fan"),
        behind=col("in_fan" if two_sided else "out_fan"),
        meetings=expr(f"int({_SIDES_MET_CONDITION})"),
    )
    return costs.where("ahead > 0 AND behind > 0 AND meetings = 0").selectExpr(
        *visited.columns,
        f"ahead <= greatest(behind, {_CHEAP_EXPANSION_THRESHOLD}) AS grow_out",
        f"behind <= greatest(ahead, {_CHEAP_EXPANSION_THRESHOLD}) AS grow_in",
    )


def _accumulate_path_credit(
    path_edges: DataFrame, flows: DataFrame, scale: float
) -> DataFrame:
    """Propagate ``flows`` back to the start of each search, crediting every vertex on the way.

    A vertex's ``flow`` is the credit assigned to each shortest path that leads to it.
    """
    parent_edges = path_edges.where("hops > 1").selectExpr(
        "id AS src", "parent AS dst", "search", "forward", "paths"
    )
    sums = F.sum("flow").alias("flow"), F.sum("credit").alias("credit")
    with pinned_edges(parent_edges, lanes=["search", "forward"]) as partitioned_edges:

        def step(state: DataFrame) -> DataFrame:
            messages = partitioned_edges.leaving(state.where("flow > 0")).selectExpr(
                "dst AS id", "search", "forward", "flow", "flow * paths AS credit"
            )
            return (
                union_by_name([messages, state.drop("flow")])
                .groupBy(_VISIT_KEYS)
                .agg(*sums)
            )

        state = partitioned_edges.iterate(
            flows, step, unfinished=any_row("flow > 0")
        ).state
    return state.groupBy("id").agg((F.sum("credit") * scale).alias("paths"))
