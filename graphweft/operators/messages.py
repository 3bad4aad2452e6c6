"""Pregel-style message passing defined with Column expressions.

Send expressions are evaluated on a triplet: the structs ``src``, ``edge`` and ``dst``. A null value
sends no message. Merge and update expressions reference the message as ``msg``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from graphweft.operators.edges import add_reverse_edges
from graphweft.plans.iteration import (
    IterationResult,
    PartitionedEdges,
    Step,
    pinned_edges,
)
from graphweft.plans.skew import SHARD, HotKeys

BOTH_ENDS = ("src", "dst")

# For each active direction, the endpoints that must all be active for an edge to send a message.
_REQUIRED_ACTIVE = {"out": ("src",), "in": ("dst",), "both": BOTH_ENDS, "either": ()}


def triplets(
    vertices: DataFrame,
    edges: DataFrame,
    hot_keys: HotKeys,
    ends: Sequence[str] = BOTH_ENDS,
) -> DataFrame:
    """Return one row per edge with the structs ``src``, ``edge`` and ``dst``.

    Only the endpoints listed in ``ends`` are joined; any other contains just its id. Spark cannot
    eliminate an unused join by itself, because it does not know that ids are unique. An endpoint
    missing from ``vertices`` has null properties.
    """
    _validate_ends(ends)
    properties = [name for name in vertices.columns if name != "id"]
    joined_ends = [end for end in BOTH_ENDS if end in ends and properties]
    vertices_by_end = {
        end: vertices.select("id", *properties).toDF(
            end, *(f"_{end}_{p}" for p in properties)
        )
        for end in joined_ends
    }
    joined_edges = hot_keys.join_each(edges, vertices_by_end, "left")

    def build_vertex_struct(end: str) -> Column:
        fields = [
            col(f"_{end}_{name}").alias(name)
            for name in properties
            if end in joined_ends
        ]
        return struct(col(end).alias("id"), *fields).alias(end)

    return joined_edges.select(
        build_vertex_struct("src"),
        struct(*edges.columns).alias("edge"),
        build_vertex_struct("dst"),
    )


def generate_messages(
    triplet_rows: DataFrame, to_dst: Column | None, to_src: Column | None
) -> DataFrame:
    """Evaluate the send expressions in one pass over the triplets and return ``(id, msg)`` rows."""
    message_structs = [
        struct(col(f"{end}.id").alias("id"), value.alias("msg"))
        for end, value in (("dst", to_dst), ("src", to_src))
        if value is not None
    ]
    if not message_structs:
        raise ValueError("give a message for to_dst, to_src or both")
    return triplet_rows.select(inline(array(*message_structs))).where("msg IS NOT NULL")


def pregel(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    merge: Column,
    update: Mapping[str, Column],
    to_dst: Column | None = None,
    to_src: Column | None = None,
    initial_message: Column | None = None,
    active_direction: str = "out",
    ends: Sequence[str] = BOTH_ENDS,
    max_steps: int | None = None,
) -> IterationResult:
    """Run synchronous supersteps until no messages are sent or ``max_steps`` is reached.

    ``vertices`` is the initial state, with a row for every endpoint. If ``initial_message`` is
    given, it is first applied to every vertex through ``update``. In the first step every edge may
    send. After that, ``active_direction`` specifies which endpoint must have received a message in
    the previous step: ``out`` (source), ``in`` (destination), ``either`` or ``both``. The aggregate
    ``merge`` reduces a vertex's messages to one, and ``update`` maps state columns to their new
    values; it applies only to recipients and can reference the step number as ``step_no``.
    ``ends`` lists the endpoints whose state the send expressions read; omitting the one that need
    not be active saves a shuffle per step.

    The result's state has an additional ``active`` column, true for the recipients of the last
    step. Its ``steps`` is the number of steps in which at least one message was sent.
    """
    _validate_pregel_args(vertices, update, active_direction, ends, max_steps)
    columns = vertices.columns
    vertices = vertices.withColumn("step_no", lit(0))
    if initial_message is not None:
        vertices = vertices.withColumn("msg", initial_message).withColumns(dict(update))
    # ``_idle`` counts the steps since a vertex's last message, to determine when the run converged.
    initial_state = vertices.select(columns).selectExpr(
        "*", "true AS active", "0 AS _idle", "1 AS step_no"
    )
    message_aggs = [merge.alias("msg"), lit(True).alias("_received")]
    has_message = col("_received").isNotNull()
    updated_cols = {
        name: when(has_message, new_value).otherwise(col(name))
        for name, new_value in update.items()
    }
    next_state_cols = [
        *(
            updated_cols[name].alias(name) if name in updated_cols else name
            for name in columns
        ),
        has_message.alias("active"),
        when(has_message, 0).otherwise(col("_idle") + 1).alias("_idle"),
        expr("step_no + 1 AS step_no"),
    ]
    with _prepare_active_triplets(edges, columns, active_direction, ends) as (
        pinned,
        get_active_triplets,
    ):

        def step(state: DataFrame) -> DataFrame:
            messages = (
                generate_messages(get_active_triplets(state), to_dst, to_src)
                .groupBy("id")
                .agg(*message_aggs)
            )
            return state.join(messages, "id", "left").select(next_state_cols)

        initial_state = initial_state.repartition("id")
        result = pinned.iterate(
            initial_state, step, stride=3, max_steps=max_steps, joins_itself=True
        )
    idle_steps = result.state.agg(F.min("_idle")).first()[0]
    steps = 0 if idle_steps is None else result.steps - idle_steps
    return IterationResult(
        result.state.drop("_idle", "step_no"), steps, result.converged
    )


@contextmanager
def _prepare_active_triplets(
    edges: DataFrame, columns: Sequence[str], active_direction: str, ends: Sequence[str]
) -> Iterator[tuple[PartitionedEdges, Step]]:
    """Yield the partitioned edges and a function that maps a state to its active triplets.

    The edges are partitioned by the endpoint that must be active (the near end), or by both for
    ``either``, so a step processes only the edges of active vertices. The opposite endpoint (the
    far end) is joined only if its state is read.
    """
    is_either = active_direction == "either"
    near_end, far_end = ("dst", "src") if active_direction == "in" else BOTH_ENDS
    needs_far_join = far_end in ends or active_direction in ("both", "either")
    vertex_struct = struct(*columns, "active")
    far_vertex = col("_far") if needs_far_join else struct(col("dst").alias("id"))
    triplet_cols = [col("_near").alias(near_end), "edge", far_vertex.alias(far_end)]
    oriented_edges = edges.select(near_end, far_end, struct(*edges.columns)).toDF(
        "src", "dst", "edge"
    )
    if is_either:
        oriented_edges = add_reverse_edges(oriented_edges)
        triplet_cols[0] = expr("if(forward, _near, _far) AS src")
        triplet_cols[2] = expr("if(forward, _far, _near) AS dst")
    hot_keys = HotKeys.of(
        oriented_edges, *(BOTH_ENDS if needs_far_join and not is_either else ["src"])
    )
    with pinned_edges(oriented_edges, hot=hot_keys) as pinned:

        def get_active_triplets(state: DataFrame) -> DataFrame:
            active_vertices = state.where("active")
            active_edges = pinned.leaving(
                active_vertices.select("id", vertex_struct.alias("_near"))
            )
            if needs_far_join:
                eligible_vertices = (
                    active_vertices
                    if far_end in _REQUIRED_ACTIVE[active_direction]
                    else state
                )
                active_edges = _join_dst_vertices(
                    active_edges,
                    eligible_vertices.select("id", vertex_struct.alias("_far")),
                    hot_keys,
                )
            # An edge between two active vertices matches from both ends; deduplicate so it sends once.
            return (
                active_edges.where("forward OR NOT _far.active")
                if is_either
                else active_edges
            ).select(triplet_cols)

        yield pinned, get_active_triplets


def _join_dst_vertices(
    edges: DataFrame, vertices: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join ``(id, _far)`` on ``dst``. If vertices are partitioned by id, only hot keys are shuffled.

    Adding the salt as a second join key would shuffle every vertex. Instead, the salt is XORed into
    the id, which leaves all other ids unchanged.
    """
    if not hot_keys:
        return edges.join(vertices.toDF("dst", "_far"), "dst")
    hot_vertices, other_vertices = hot_keys.split(vertices, "id")
    replicas = hot_keys.replicate(hot_vertices, "id").selectExpr(
        f"id ^ {SHARD} AS _home", "_far"
    )
    salted_vertices = other_vertices.toDF("_home", "_far").union(
        replicas.repartition("_home")
    )
    salted_edges = (
        hot_keys.spread(edges, "dst")
        .withColumn("_home", expr(f"dst ^ {SHARD}"))
        .drop(SHARD)
    )
    # Use two inequalities, because Spark would add an equality predicate to the join key.
    return salted_edges.join(salted_vertices, "_home").where(
        "_far.id >= dst AND _far.id <= dst"
    )


def _validate_ends(ends: Sequence[str]) -> None:
    if not set(ends) <= set(BOTH_ENDS):
        raise ValueError(f"ends must be among {BOTH_ENDS}, not {ends!r}")


def _validate_pregel_args(
    vertices: DataFrame,
    update: Mapping[str, Column],
    active_direction: str,
    ends: Sequence[str],
    max_steps: int | None,
) -> None:
    _validate_ends(ends)
    if active_direction not in _REQUIRED_ACTIVE:
        raise ValueError(f"active_direction must be one of {sorted(_REQUIRED_ACTIVE)}")
    if reserved := {"active", "msg", "step_no"} & set(vertices.columns):
        raise ValueError(f"the state cannot have columns named {sorted(reserved)}")
    if unknown := set(update) - (set(vertices.columns) - {"id"}):
        raise ValueError(f"update names columns that are not state: {sorted(unknown)}")
    if max_steps is not None and max_steps < 0:
        raise ValueError("max_steps cannot be negative")
