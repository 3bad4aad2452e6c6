"""Connected and strongly connected components."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, least, lit

from graphweft.functions.randomness import seeded_hash
from graphweft.operators.degrees import degree_table
from graphweft.operators.edges import (
    add_reverse_edges,
    get_endpoints,
    links,
    reverse,
    join_endpoints,
    drop_self_loops,
)
from graphweft.operators.longest_paths import find_cycle_affected_ids
from graphweft.operators.propagation import propagate_minimum
from graphweft.operators.searches import find_reachable_ids
from graphweft.plans.checkpoints import checkpoint, materialize
from graphweft.plans.frames import create_bigint_df, union_by_name
from graphweft.plans.sessions import rebind_to_session
from graphweft.plans.skew import salted_lookup_join, get_bounded_task_session

_STEPS_BEFORE_CONTRACTING = 8
_MAX_TRIALS = 48
_TRIAL_EDGE_BUDGET = 200_000


def connected_components(edges: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return ``(id, component, size)`` for every endpoint and all ``ids``, ignoring direction.

    A component is identified by its smallest id. Random labels are propagated for a few steps,
    vertices that share a label are contracted, and the algorithm recurses on the smaller graph.
    Each level shortens every path by a large factor, so the number of steps is logarithmic in the
    diameter. A larger graph increases the number of tasks, not their size.
    """
    spark = edges.sparkSession
    session = get_bounded_task_session(spark, edges.count())
    labels = _compute_component_labels(
        rebind_to_session(edges.select("src", "dst"), session), level=0
    )
    components = labels_to_components(labels, ids)
    return (
        components
        if session is spark
        else materialize(rebind_to_session(components, session), reader=spark)
    )


def strongly_connected_components(
    edges: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, component, size)`` for the groups of mutually reachable vertices (SCCs)."""
    labels = _compute_scc_labels(drop_self_loops(edges).select("src", "dst"))
    return labels_to_components(labels, get_endpoints(edges) if ids is None else ids)


def bow_tie_decomposition(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``strongly_connected_components`` plus each id's ``zone`` relative to the largest SCC.

    The zones are ``core`` for its members, ``in`` for vertices that reach it, ``out`` for vertices
    reachable from it, and ``other``. A search from the best-connected vertex runs first. It usually
    finds the core and the zones at once, leaving only a small graph for the general algorithm.
    """
    edges = drop_self_loops(edges).select("src", "dst")
    by_degree = degree_table(edges).orderBy(
        least("in_degree", "out_degree").desc(), "id"
    )
    pivot = [row.id for row in by_degree.take(1)]
    marks = _mark_reachable(edges, pivot)
    components = materialize(
        labels_to_components(_compute_scc_labels(edges, marks), ids)
    )
    core = [
        row.component for row in components.orderBy(desc("size"), "component").take(1)
    ]
    if marks.where(col("id").isin(core) & expr("above = below")).isEmpty():
        marks = _mark_reachable(edges, core)
    zone = (
        "CASE WHEN above = below THEN 'core' WHEN below IS NOT NULL THEN 'in' "
        "WHEN above IS NOT NULL THEN 'out' ELSE 'other' END AS zone"
    )
    return components.join(marks, "id", "left").selectExpr(
        "id", "component", "size", zone
    )


def find_cycles(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vertices affected by cycles and the edges that lie on a cycle.

    The vertices are ``(id, on_cycle, cycle_id, cycle_size)``; the last two columns describe the
    SCC and are null for a vertex that is only downstream of a cycle.
    """
    affected = find_cycle_affected_ids(edges)
    candidate_edges = materialize(
        salted_lookup_join(edges, affected.selectExpr("id AS src"), "src", "left_semi")
    )
    components = materialize(strongly_connected_components(candidate_edges, affected))
    labeled_edges = join_endpoints(
        candidate_edges, components.select("id", "component")
    )
    cycle_edges = checkpoint(
        labeled_edges.where("src_component = dst_component").select(*edges.columns)
    )
    cycle_vertices = get_endpoints(cycle_edges).join(components, "id")
    vertices = affected.join(cycle_vertices, "id", "left").selectExpr(
        "id",
        "component IS NOT NULL AS on_cycle",
        "component AS cycle_id",
        "size AS cycle_size",
    )
    return vertices, cycle_edges


def find_component_merges(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return ``(component, renamed)`` for components that merge into one with a smaller id.

    ``components`` is ``(id, component)`` for the endpoints of ``new_edges``. Only the graph that
    these edges form between components is searched.
    """
    component_edges = join_endpoints(new_edges, components).selectExpr(
        "src_component AS src", "dst_component AS dst"
    )
    merged = connected_components(materialize(links(component_edges))).where(
        "id != component"
    )
    return materialize(merged.selectExpr("id AS component", "component AS renamed"))


def labels_to_components(labels: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Convert ``(id, label)`` to ``(id, component, size)``; unlabeled ``ids`` become singletons."""
    components = labels.groupBy("label").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    assignments = salted_lookup_join(labels, components, "label").select(
        "id", "component", "size"
    )
    if ids is None:
        return assignments
    return ids.join(assignments, "id", "full").selectExpr(
        "id", "coalesce(component, id) AS component", "coalesce(size, 1) AS size"
    )


def _compute_component_labels(edges: DataFrame, level: int) -> DataFrame:
    initial_state = get_endpoints(edges).withColumn("best", seeded_hash(level, "id"))
    result = propagate_minimum(
        add_reverse_edges(edges).drop("forward"),
        initial_state,
        col("best"),
        max_steps=_STEPS_BEFORE_CONTRACTING,
    )
    labels = result.state.selectExpr("id", "best AS label")
    if result.converged:
        return labels
    contracted_edges = join_endpoints(edges, labels).selectExpr(
        "src_label AS src", "dst_label AS dst"
    )
    coarse_labels = _compute_component_labels(
        materialize(links(contracted_edges)), level + 1
    )
    relabeled = salted_lookup_join(
        labels, coarse_labels.toDF("label", "merged"), "label", "left"
    )
    # Rehash the labels that did not merge so they do not collide with the next level's labels.
    final_label = coalesce("merged", seeded_hash(level + 1, "label"))
    return materialize(relabeled.select("id", final_label.alias("label")))


def _compute_scc_labels(edges: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Return ``(id, label)`` covering every SCC with more than one vertex.

    Every vertex gets a random mark. Members of an SCC share the same minimum mark upstream
    (``above``) and downstream (``below``). Where the two are equal the SCC is resolved, and an edge
    whose endpoints have different marks belongs to no SCC. The process repeats on the remaining
    edges. As they shrink, more independent trials run in parallel, which reduces the level count.
    """
    labels_by_level = []
    for level in count():
        if marks is None:
            num_trials = min(_MAX_TRIALS, 1 + _TRIAL_EDGE_BUDGET // (1 + edges.count()))
            vertex_trials = get_endpoints(edges).selectExpr(
                "id", f"explode(sequence(1, {num_trials})) AS trial"
            )
            initial_marks = vertex_trials.withColumn(
                "best", seeded_hash(level, "trial", "id")
            )
            marks = _propagate_min_marks(edges, initial_marks, num_trials)
        classified = marks.groupBy("id").agg(
            expr("min(if(above = below, struct(trial, above), NULL)) AS proof"),
            expr("bit_xor(xxhash64(trial, above, above IS NULL, below)) AS class"),
        )
        classified = materialize(classified.select("id", "class", "proof.*"))
        resolved = classified.where("trial IS NOT NULL")
        scc_labels = resolved.groupBy("above", "trial").agg(F.min("id").alias("label"))
        labels_by_level.append(
            salted_lookup_join(resolved, scc_labels, ["above", "trial"]).select(
                "id", "label"
            )
        )
        unresolved_edges = join_endpoints(edges, classified, how="left").where(
            "src_class <=> dst_class AND src_trial IS NULL AND dst_trial IS NULL"
        )
        edges = materialize(unresolved_edges.select("src", "dst"))
        marks = None
        if edges.isEmpty():
            return materialize(union_by_name(labels_by_level))
        edges = _trim_edges(edges)


def _mark_reachable(edges: DataFrame, pivot_ids: list[int]) -> DataFrame:
    """Mark the descendants and ancestors of the pivot vertex, if one is given."""
    sources = create_bigint_df(edges.sparkSession, id=pivot_ids)
    descendants = find_reachable_ids(edges, sources).selectExpr("id", "0L AS above")
    ancestors = find_reachable_ids(reverse(edges), sources).selectExpr(
        "id", "0L AS below"
    )
    return materialize(
        descendants.join(ancestors, "id", "full").withColumn("trial", lit(1))
    )


def _propagate_min_marks(
    edges: DataFrame, initial_marks: DataFrame, num_trials: int
) -> DataFrame:
    """Return the minimum mark upstream (``above``) and downstream (``below``) per id and trial."""
    initial_state = initial_marks.selectExpr(
        "*", "explode(array(true, false)) AS forward"
    )
    keys = ["trial", "forward"]
    result = propagate_minimum(
        add_reverse_edges(edges), initial_state, col("best"), keys=keys, load=num_trials
    )
    return result.state.groupBy("id", "trial").agg(
        expr("min(best) FILTER (WHERE forward) AS above"),
        expr("min(best) FILTER (WHERE NOT forward) AS below"),
    )


def _trim_edges(edges: DataFrame) -> DataFrame:
    internal_ids = (
        degree_table(edges).where("in_degree > 0 AND out_degree > 0").select("id")
    )
    return materialize(join_endpoints(edges, internal_ids, how="left_semi"))
