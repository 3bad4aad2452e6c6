"""Delta-based PageRank.

Every vertex starts with ``rank = delta = reset``. In each step, the vertices whose delta exceeds
the tolerance divide it among their outgoing edges; ``1 - reset`` times the sum that a vertex
receives is its new delta and is added to its rank. When no messages are sent, ranks are normalized
to sum to the number of vertices. The tolerance therefore helps define the result, not only its
precision. Parallel edges and self-loops are counted.

Global PageRank is computed over packed edges. Personalized walks, which may be numerous and reach
few vertices each, are propagated as DataFrame rows. A rank is the sum of a vertex's deltas, so each
personalized step processes only the pending deltas. These are merged into the state,
``(id, rank, delta)``, once per checkpoint. Walks batched together each have a *slot*: a rank column
and a delta column with the same suffix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)

from graphweft.plans.checkpoints import CheckpointManager, cut_plan, materialize
from graphweft.plans.filesystem import join_path
from graphweft.plans.frames import union_by_name
from graphweft.plans.iteration import PartitionedEdges, Step, pinned_edges
from graphweft.plans.ordering import add_row_numbers
from graphweft.plans.packing import (
    Arrays,
    Block,
    MessageBatch,
    PrepareFn,
    ReceiveFn,
    packed_edges,
)
from graphweft.plans.skew import HotKeys, salted_lookup_join
from graphweft.sources.stored import VersionedTable

RESET_PROBABILITY = 0.15

_STEPS_PER_CHECKPOINT = 10
_WALKS_PER_ROW = 8
_LOG_COLUMNS = ("round_no", "senders", "messages", "added")

# Returns the ratio of a state's residual to the maximum residual allowed at convergence.
_ResidualRatioFn = Callable[[DataFrame], float]


def pagerank(
    degrees: DataFrame,
    edges: DataFrame,
    tolerance: float,
    reset: float = RESET_PROBABILITY,
    weight: Column | None = None,
) -> DataFrame:
    """Return ``(id, rank)`` for every row of ``degrees``, a stored ``degree_table`` of all vertices.

    With ``weight``, a vertex divides its delta in proportion to edge weight, and edges without a
    positive weight are ignored. Without it, the edges are read only once.
    """
    return normalize_ranks(
        compute_unscaled_ranks(degrees, edges, tolerance, reset, weight)
    )


def compute_unscaled_ranks(
    degrees: DataFrame,
    edges: DataFrame,
    tolerance: float,
    reset: float = RESET_PROBABILITY,
    weight: Column | None = None,
) -> DataFrame:
    """Compute ``pagerank`` without the final normalization, as ``refresh_ranks`` expects."""
    _validate_params(tolerance, reset)
    hot_keys = HotKeys.counted(degrees, "id", "out_degree")
    if weight is None:
        edges = edges.select("src", "dst")
    else:
        edges = edges.select("src", "dst", weight.cast("double").alias("weight"))
        edges = edges.where("weight > 0")

    def send(block: Block, delta: np.ndarray) -> MessageBatch:
        return _send_deltas(
            block, {"delta": delta, "active": delta > tolerance, "total": block.totals}
        )

    with packed_edges(
        edges, degrees, hot=hot_keys, prepare=_make_out_weights_fn(edges, hot_keys)
    ) as packed:
        ranks = packed.summed_waves(
            reset, send, lambda block, messages: _compute_inflow(block, messages, reset)
        )
        return materialize(ranks.toDF("id", "rank"))


def normalize_ranks(ranks: DataFrame) -> DataFrame:
    """Scale the ``rank`` column to a mean of 1."""
    mean = ranks.agg(avg("rank")).first()[0]
    return ranks.withColumn("rank", col("rank") / (mean or 1.0))


def refresh_ranks(
    previous_ranks: DataFrame,
    ids: DataFrame,
    edges: DataFrame,
    tolerance: float,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Incrementally update the unscaled ``previous_ranks`` after the graph has changed.

    Only each old rank's residual in the PageRank equation is propagated, and small residuals are
    accumulated until they are large enough to send. Every resulting unscaled rank is within a
    relative error of ``tolerance / reset`` of its fully converged value.
    """
    _validate_params(tolerance, reset)
    initial_ranks = materialize(
        ids.join(previous_ranks, "id", "left").fillna({"rank": 0.0})
    )
    edges = edges.select("src", "dst")
    initial_state = _with_out_weights(initial_ranks, edges).selectExpr(
        "*", "rank AS delta", "0D AS kept", "true active"
    )
    # A send threshold well below the tolerance keeps residuals from crossing it one after another.
    send_threshold = tolerance / 20
    receive = _make_receive_fn(send_threshold, reset)

    def compute_residuals(
        block: Block, state: Arrays, messages: MessageBatch
    ) -> Arrays:
        rank = reset + _compute_inflow(block, messages, reset)
        delta = rank - state["rank"]
        return {"rank": rank, "delta": delta, "active": abs(delta) > send_threshold}

    def accumulate_residuals(
        block: Block, state: Arrays, messages: MessageBatch
    ) -> Arrays:
        unsent = state["kept"] + state["delta"] * ~state["active"]
        return receive(block, state, messages) | {"kept": unsent}

    def flush_residuals(block: Block, state: Arrays, messages: MessageBatch) -> Arrays:
        new_state = accumulate_residuals(block, state, messages)
        delta = new_state["delta"] + new_state["kept"]
        zeros = np.zeros(len(block.ids))
        return new_state | {
            "delta": delta,
            "kept": zeros,
            "active": abs(delta) > send_threshold,
        }

    with packed_edges(edges, initial_ranks) as packed:
        packed.begin(initial_state, _send_deltas)
        packed.advance([compute_residuals], _send_deltas)
        num_steps = _STEPS_PER_CHECKPOINT
        while num_steps:
            packed.advance(
                [accumulate_residuals] * (num_steps - 1) + [flush_residuals],
                _send_deltas,
            )
            num_steps = _estimate_remaining_steps(
                _make_residual_ratio_fn(tolerance)(packed.rows()), reset
            )
        return materialize(packed.rows().select("id", "rank"))


def personalized_ranks(
    edges: DataFrame, sources: DataFrame, error: float, reset: float = RESET_PROBABILITY
) -> DataFrame:
    """Return personalized PageRank scores as ``(topic, id, score)``.

    ``sources`` holds distinct ``(topic, id)`` rows: the vertices where each topic's random walk
    restarts. The walk also restarts at dangling vertices. For each topic, the scores sum to 1 and
    their L1 error is at most ``error``. Several topics are batched into one message.
    """
    _validate_params(error, reset)
    source_counts = sources.groupBy("topic").agg(count("*").alias("sources"))
    numbered_topics = add_row_numbers(source_counts, ["topic"])
    topics = materialize(
        numbered_topics.selectExpr("topic", "sources", "place - 1 AS walk")
    )
    num_walks = max(topics.count(), 1)
    slots = range(min(num_walks, _WALKS_PER_ROW))
    # Grouping by ``id`` alone preserves the state's partitioning between steps.
    batch_keys = ["batch"] if num_walks > _WALKS_PER_ROW else []
    initial_aggs = (
        expr(
            f"sum(1 / sources) FILTER (WHERE walk % {_WALKS_PER_ROW} = {slot}) AS {name}{slot}"
        )
        for name in ("rank", "delta")
        for slot in slots
    )
    batch = expr(f"walk - walk % {_WALKS_PER_ROW}")
    initial_state = sources.join(topics, "topic").withColumn("batch", batch)
    initial_state = initial_state.groupBy("id", *batch_keys).agg(*initial_aggs)
    # The rank still to be added is at most (1 - reset) / reset times the current residual, and
    # normalizing to a sum of 1 can double the error.
    max_residual = error * reset / (2 * (1 - reset))

    def compute_residual_ratio(state: DataFrame) -> float:
        slot_residuals = array(
            *(F.sum(f"delta{slot}") / F.sum(f"rank{slot}") for slot in slots)
        )
        batch_residuals = state.groupBy(batch_keys).agg(
            array_max(slot_residuals).alias("travelling")
        )
        return (batch_residuals.agg(F.max("travelling")).first()[0] or 0) / max_residual

    tolerance = max_residual / (1 + edges.count() + sources.count())
    hot_keys = HotKeys.of(edges, "src")
    with pinned_edges(
        _build_transitions(edges, hot_keys), hot=hot_keys, load=num_walks
    ) as pinned:
        state = _propagate_deltas(
            pinned, initial_state, tolerance, reset, compute_residual_ratio
        )
    exploded_ranks = posexplode(array(*(f"rank{slot}" for slot in slots))).alias(
        "slot", "rank"
    )
    walk_ranks = state.select("id", *batch_keys, exploded_ranks).where(
        "rank IS NOT NULL"
    )
    walk_ranks = walk_ranks.selectExpr(
        "id", "rank", f"{'batch' if batch_keys else '0L'} + slot AS walk"
    )
    totals = (
        walk_ranks.groupBy("walk")
        .agg(F.sum("rank").alias("total"))
        .join(topics, "walk")
    )
    return salted_lookup_join(walk_ranks, totals, "walk").selectExpr(
        "topic", "id", "rank / total AS score"
    )


class ResumablePageRank:
    """PageRank that checkpoints to a directory, so that another process can resume it.

    The state and the log are versioned by the number of completed steps. The log is written first
    and read as of the state's version, so an interruption never loses or duplicates a step.
    """

    _LOG_SCHEMA = "round_no INT, senders BIGINT, messages BIGINT, added DOUBLE"

    def __init__(self, spark: SparkSession, checkpoint_dir: str) -> None:
        self.spark = spark
        self._settings = VersionedTable(spark, join_path(checkpoint_dir, "settings"))
        self._edges = VersionedTable(spark, join_path(checkpoint_dir, "edges"))
        self._state = VersionedTable(spark, join_path(checkpoint_dir, "state"))
        self._log = VersionedTable(
            spark, join_path(checkpoint_dir, "log"), schema=self._LOG_SCHEMA
        )

    @property
    def started(self) -> bool:
        """Whether the checkpoint directory contains a run."""
        return self._state.version is not None

    def start(
        self,
        ids: DataFrame,
        edges: DataFrame,
        tolerance: float,
        reset: float = RESET_PROBABILITY,
    ) -> None:
        """Save the graph, the settings and the initial state."""
        _validate_params(tolerance, reset)
        if self.started:
            raise ValueError(
                "this folder holds a run already; call advance to continue it"
            )
        settings = {"tolerance": lit(tolerance), "reset": lit(reset)}
        self._settings.replace(
            self.spark.range(0, 1, 1, 1).withColumns(settings).drop("id")
        )
        self._edges.replace(edges.select("src", "dst"))
        self._state.replace(_init_state(ids, reset), version=0)

    def advance(self, stop_after: int | None = None) -> bool:
        """Resume from the saved state, up to step ``stop_after``. Return True once converged."""
        tolerance, reset = self._settings.read().first()
        completed_steps = self._state.version
        edges = self._edges.read().select("src", "dst")
        saved_state = (
            self._state.read()
            .fillna({"delta": 0.0})
            .withColumn("active", _exceeds_tolerance(tolerance))
        )
        with packed_edges(edges, saved_state) as packed:
            packed.begin(_with_out_weights(saved_state, edges), _send_deltas)
            while packed.sending():
                num_steps = _STEPS_PER_CHECKPOINT
                if stop_after is not None:
                    num_steps = min(num_steps, stop_after - completed_steps)
                if num_steps <= 0:
                    return False
                step_numbers = range(
                    completed_steps + 1, completed_steps + num_steps + 1
                )
                packed.advance(
                    [
                        _make_logging_receive_fn(step_no, tolerance, reset)
                        for step_no in step_numbers
                    ],
                    _send_deltas,
                )
                block_logs = packed.table(_get_block_log, self._LOG_SCHEMA).where(
                    f"round_no > {completed_steps}"
                )
                log_aggs = (F.sum(name).alias(name) for name in _LOG_COLUMNS[1:])
                log_entries = materialize(
                    block_logs.groupBy("round_no").agg(*log_aggs).where("senders > 0")
                )
                completed_steps += num_steps
                self._log.replace(
                    union_by_name([self.log(), log_entries]).coalesce(1),
                    version=completed_steps,
                )
                self._state.replace(
                    packed.rows().select("id", "rank", "delta"), version=completed_steps
                )
        return True

    def ranks(self) -> DataFrame:
        """Return the normalized ``(id, rank)`` as of the saved state."""
        return normalize_ranks(self._state.read().select("id", "rank"))

    def log(self) -> DataFrame:
        """Return the sender count, message count and rank added per saved step that sent messages."""
        return self._log.read(as_of=self._state.version)


def _validate_params(tolerance: float, reset: float) -> None:
    if not tolerance > 0:
        raise ValueError("the tolerance must be positive")
    if not 0 < reset < 1:
        raise ValueError("the reset probability must lie between 0 and 1")


def _init_state(ids: DataFrame, reset: float) -> DataFrame:
    return ids.select("id", lit(reset).alias("rank"), lit(reset).alias("delta"))


def _with_out_weights(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``total`` weight of each vertex's outgoing edges, or its out-degree if unweighted."""
    weight = col("weight") if "weight" in edges.columns else lit(1.0)
    totals = edges.groupBy(col("src").alias("id")).agg(F.sum(weight).alias("total"))
    return vertices.join(totals, "id", "left").fillna({"total": 0.0})


def _make_out_weights_fn(edges: DataFrame, hot_keys: HotKeys) -> PrepareFn:
    """Return a function that sets a block's ``totals`` to each vertex's total outgoing weight.

    A block holds all edges of its vertices except for hot keys, which are aggregated separately.
    """
    weight = col("weight") if "weight" in edges.columns else lit(1.0)
    hot_totals_df = edges.where(hot_keys.holds("src")).groupBy("src").agg(F.sum(weight))
    hot_totals = dict(hot_totals_df.collect() if hot_keys else ())

    def with_totals(block: Block) -> Block:
        totals = np.diff(block.starts).astype(float)
        if block.weights is not None:
            sources = np.flatnonzero(totals)
            totals[sources] = np.add.reduceat(block.weights, block.starts[sources])
            block = replace(block, weights=_downcast_weights(block.weights))
        totals[np.searchsorted(block.ids, np.array([*hot_totals], np.int64))] = [
            *hot_totals.values()
        ]
        return replace(block, totals=totals)

    return with_totals


def _downcast_weights(weights: np.ndarray) -> np.ndarray:
    """Downcast the weights to a smaller dtype if the conversion is lossless."""
    with np.errstate(all="ignore"):
        candidates = (
            weights.astype(dtype) for dtype in (np.uint8, np.uint16, np.float32)
        )
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, weights)
            ),
            weights,
        )


def _send_deltas(block: Block, state: Arrays) -> MessageBatch:
    """Divide each active vertex's delta among its outgoing edges and sum by destination."""
    out_degrees = np.diff(block.starts)
    senders = np.flatnonzero(state["active"])
    edge_mask = np.repeat(state["active"], out_degrees)
    out_degrees = out_degrees[senders]
    deltas = state["delta"][senders]
    totals = state["total"][senders]
    if block.weights is None:
        contributions = np.repeat(deltas / np.maximum(totals, 1), out_degrees)
    else:
        contributions = np.repeat(deltas, out_degrees) / (
            np.repeat(totals, out_degrees) / block.weights[edge_mask]
        )
    sums = np.bincount(block.slots[edge_mask], contributions)
    slots = np.flatnonzero(sums != 0)
    return MessageBatch(slots, {"delta": sums[slots]})


def _compute_inflow(block: Block, messages: MessageBatch, reset: float) -> np.ndarray:
    return (1 - reset) * np.bincount(
        messages.to, messages.values["delta"], len(block.ids)
    )


def _make_receive_fn(tolerance: float, reset: float) -> ReceiveFn:
    """Return a receive function that adds a vertex's inflow to its rank and sets it as its delta."""

    def receive(block: Block, state: Arrays, messages: MessageBatch) -> Arrays:
        delta = _compute_inflow(block, messages, reset)
        return {
            "rank": state["rank"] + delta,
            "delta": delta,
            "active": abs(delta) > tolerance,
        }

    return receive


def _build_transitions(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return ``(src, dst, divisor)``; an edge carries its source's delta divided by ``divisor``."""
    out_degrees = edges.groupBy("src").agg(count("*").cast("double").alias("divisor"))
    return hot_keys.join(edges.select("src", "dst"), out_degrees, "src")


def _keys(state: DataFrame) -> list[str]:
    return [
        name for name in state.columns if not name.startswith(("id", "rank", "delta"))
    ]


def _get_delta_suffixes(state: DataFrame) -> list[str]:
    return [
        name.removeprefix("delta") for name in state.columns if name.startswith("delta")
    ]


def _exceeds_tolerance(tolerance: float, delta_col: str = "delta") -> Column:
    return F.abs(delta_col) > tolerance


def _make_residual_ratio_fn(tolerance: float) -> _ResidualRatioFn:
    return (
        lambda state: (state.selectExpr("max(abs(delta))").first()[0] or 0) / tolerance
    )


def _estimate_remaining_steps(residual_ratio: float, reset: float) -> int:
    """Estimate the number of steps until convergence, capped at one checkpoint interval.

    The residual decays by the fraction ``reset`` per step, so planning more steps is wasteful.
    """
    remaining = math.log(max(residual_ratio, 1)) / -math.log(1 - reset)
    return min(_STEPS_PER_CHECKPOINT, math.ceil(remaining) + 1) if remaining > 0 else 0


def _compute_step_deltas(
    pinned: PartitionedEdges,
    state: DataFrame,
    tolerance: float,
    reset: float,
    num_steps: int,
    truncate_lineage: Step = cut_plan,
) -> list[DataFrame]:
    """Return the new deltas for each of the next ``num_steps`` steps."""
    delta_cols = [f"delta{slot}" for slot in _get_delta_suffixes(state)]
    batch_keys = _keys(state)
    is_active = reduce(
        or_, (_exceeds_tolerance(tolerance, name) for name in delta_cols)
    )
    active_deltas = [
        when(_exceeds_tolerance(tolerance, name), col(name)).alias(name)
        for name in delta_cols
    ]
    recipient_keys = [col("dst").alias("id"), *batch_keys]
    inflow_aggs = [
        ((1 - reset) * expr(f"sum({name} / divisor)")).alias(name)
        for name in delta_cols
    ]
    step_deltas = [state]
    for _ in range(num_steps):
        senders = step_deltas[-1].where(is_active)
        messages = pinned.leaving(
            senders.select("id", *batch_keys, *active_deltas)
            if delta_cols[1:]
            else senders
        )
        step_deltas.append(
            truncate_lineage(messages.groupBy(recipient_keys).agg(*inflow_aggs))
        )
    return step_deltas[1:]


def _apply_deltas(
    state: DataFrame, step_deltas: Sequence[DataFrame], tolerance: float
) -> DataFrame:
    """Merge ``step_deltas`` into the state. Deltas too small to send are carried forward."""
    state_keys = ["id", *_keys(state)]
    rank_cols, delta_cols = (
        [name + slot for slot in _get_delta_suffixes(state)]
        for name in ("rank", "delta")
    )
    unsent_deltas = [
        when(~_exceeds_tolerance(tolerance, name), col(name)).alias(name)
        for name in delta_cols
    ]
    rank_increments = [
        col(delta).alias(rank)
        for delta, rank in zip(delta_cols, rank_cols, strict=True)
    ]
    combined = state.select(*state_keys, *rank_cols, *unsent_deltas).union(
        step_deltas[-1].select(*state_keys, *rank_increments, *delta_cols)
    )
    if earlier_deltas := step_deltas[:-1]:
        combined = combined.union(
            reduce(DataFrame.union, earlier_deltas).select(
                *state_keys, *rank_increments, *unsent_deltas
            )
        )
    return combined.groupBy(state_keys).agg(
        *(F.sum(name).alias(name) for name in rank_cols + delta_cols)
    )


def _propagate_deltas(
    pinned: PartitionedEdges,
    initial_state: DataFrame,
    tolerance: float,
    reset: float,
    residual_ratio_fn: _ResidualRatioFn,
) -> DataFrame:
    num_steps, delta_checkpoints = _STEPS_PER_CHECKPOINT, CheckpointManager(
        initial_state.sparkSession
    )
    # A step's deltas are much smaller than its messages, which can be freed once they are saved.
    truncate_lineage = delta_checkpoints.add if pinned.bulky else cut_plan

    def run_steps(state: DataFrame) -> DataFrame:
        step_deltas = _compute_step_deltas(
            pinned, state, tolerance, reset, num_steps, truncate_lineage
        )
        return _apply_deltas(state, step_deltas, tolerance)

    def should_continue(state: DataFrame) -> bool:
        nonlocal num_steps
        delta_checkpoints.clear()
        num_steps = _estimate_remaining_steps(residual_ratio_fn(state), reset)
        return num_steps > 0

    return pinned.iterate(
        initial_state, run_steps, unfinished=should_continue, stride=1
    ).state


def _make_logging_receive_fn(step_no: int, tolerance: float, reset: float) -> ReceiveFn:
    """Return a receive function for ``step_no`` that also appends send metrics to the block's log."""
    receive = _make_receive_fn(tolerance, reset)

    def receive_and_log(block: Block, state: Arrays, messages: MessageBatch) -> Arrays:
        sender_mask = state["active"] & block.own & (state["total"] > 0)
        num_messages = state["total"][sender_mask].sum()
        rank_added = (1 - reset) * state["delta"][sender_mask].sum()
        entry = zip(
            _LOG_COLUMNS,
            (np.int32(step_no), sender_mask.sum(), np.int64(num_messages), rank_added),
            strict=True,
        )
        log = {name: np.array([*state.get(name, ()), value]) for name, value in entry}
        return receive(block, state, messages) | log

    return receive_and_log


def _get_block_log(block: Block, state: Arrays) -> Arrays:
    return {name: state[name] for name in _LOG_COLUMNS}
