"""The iteration loop shared by the iterative operators.

A loop needs its own SQL configuration, so it runs in an isolated session. It takes its initial
state from the caller's session and rebinds the result to that session.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from graphweft.plans.checkpoints import (
    CheckpointManager,
    chained_cuts,
    checkpoint,
    cut_plan,
    materialize,
    shuffle_scope,
)
from graphweft.plans.frames import union_by_name
from graphweft.plans.sessions import create_isolated_session, rebind_to_session
from graphweft.plans.settings import SHUFFLE_PARTITIONS, get_loop_rows_per_task
from graphweft.plans.skew import SHARD, HotKeys

log = logging.getLogger(__name__)

Step = Callable[[DataFrame], DataFrame]
Test = Callable[[DataFrame], bool]

# Relative cost per state row in ``unfold``: one task reads a whole stride's uncompressed states.
UNROLL_LOAD_FACTOR = 30

_MEASUREMENT_INTERVAL = 6
_UNROLL_STRIDE = 5
_MIN_ROWS_PER_TASK = 15_000
_FULL_TASKS_PER_PASS = 5
# Every pass scans the whole state; with more passes, each one's messages would be small next to it.
_MAX_PASSES = 4

_FIXED_PARTITIONING_CONF = {
    # A checkpoint preserves its partitioning only if the plan was not adaptive.
    "spark.sql.adaptive.enabled": "false",
    # Both sides of a step's join are already co-partitioned; a broadcast would move one again.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Inferred constraints accumulate across steps and prune nothing here.
    "spark.sql.constraintPropagation.enabled": "false",
    # Lets all steps reuse the same generated code.
    "spark.sql.codegen.useIdInClassName": "false",
}


@dataclass(frozen=True)
class IterationResult:
    """The final state of a loop, the number of steps it ran and whether it converged."""

    state: DataFrame
    steps: int
    converged: bool


def any_row(condition: Column | str) -> Test:
    """Return a predicate that checks whether any row of a state matches ``condition``."""
    return lambda state: not state.where(condition).isEmpty()


any_active = any_row("active")


def upsert_state(
    state: DataFrame, updates: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Union ``state`` with ``updates``, which ``aggregates`` first reduce to one row per key.

    A state that was last grouped by ``keys`` is co-partitioned with the aggregated updates, so
    grouping the result by ``keys`` again does not shuffle the state.
    """
    return state.union(updates.groupBy(*keys).agg(*aggregates))


class PartitionedEdges:
    """Edges partitioned and sorted by source, with the loops that join against them.

    ``bulky`` is true if the messages of several steps are too large to keep on disk at once.
    """

    def __init__(
        self,
        edges: DataFrame,
        lanes: Sequence[str],
        hot: HotKeys,
        load: float,
        in_passes: bool,
    ) -> None:
        self.hot = hot
        self._caller = edges.sparkSession
        self._session = create_isolated_session(self._caller, _FIXED_PARTITIONING_CONF)
        self._rows_per_task = get_loop_rows_per_task(self._caller)
        self._keys = ["id", *lanes]
        edges = self.adopt(edges.withColumnRenamed("src", "id"))
        if hot:
            edges = hot.spread(edges, "id")
            self._keys = [*self._keys, SHARD]
        required_passes = math.ceil(
            hot.rows * load / (_FULL_TASKS_PER_PASS * self._rows_per_task)
        )
        self.bulky = required_passes > 1
        self.passes = (
            min(required_passes, _MAX_PASSES) if self.bulky and in_passes else 1
        )
        if self.passes > 1:
            # With this many keys, object hash aggregation falls back to sorting, and sorts twice.
            self._session.conf.set(
                "spark.sql.execution.useObjectHashAggregateExec", "false"
            )
            # Each pass would build a Bloom filter of its sources, and leave that shuffle on disk.
            self._session.conf.set(
                "spark.sql.optimizer.runtime.bloomFilter.enabled", "false"
            )
        self._lay_out(edges, self._partitions_for(hot.rows * load / self.passes))

    def adopt(self, df: DataFrame) -> DataFrame:
        """Rebind ``df`` to the loop's session, for plans that join to the edges outside a loop."""
        return rebind_to_session(df, self._session)

    def hand_back(self, df: DataFrame) -> DataFrame:
        """Rebind ``df`` to the caller's session."""
        return rebind_to_session(df, self._caller)

    def leaving(self, frontier: DataFrame) -> DataFrame:
        """Join ``frontier`` to its outgoing edges on ``id``, adding ``dst`` and edge properties."""
        if not self.hot:
            return frontier.join(self.edges, self._keys)
        return (
            self.hot.replicate(frontier, "id").join(self.edges, self._keys).drop(SHARD)
        )

    def gathered(self, messages: DataFrame, aggregate_fn: Step) -> DataFrame:
        """Reduce ``messages`` with ``aggregate_fn``, a chain of groupings that all include ``id``.

        All groupings share one shuffle. Messages to hot keys are the exception: for those, each
        grouping does its own shuffle after partial aggregation.
        """
        if not self.hot:
            return aggregate_fn(messages.repartition("id"))
        hot_messages, other_messages = self.hot.split(messages, "id")
        return aggregate_fn(other_messages.repartition("id")).union(
            aggregate_fn(hot_messages)
        )

    def iterate(
        self,
        state: DataFrame,
        step: Step,
        *,
        unfinished: Test = any_active,
        stride: int = 4,
        max_steps: int | None = None,
        joins_itself: bool = False,
        keep_states: bool = False,
    ) -> IterationResult:
        """Apply ``step`` until the state is no longer ``unfinished``, or ``max_steps`` times.

        Every ``stride`` steps run as one Spark job that ends in a reliable checkpoint, so a lost
        executor costs at most that many steps. A step must leave a converged state unchanged.

        Set ``joins_itself`` if a step joins the state to something derived from it. Spark's size
        estimate is then squared in every step, until arithmetic on it stalls the planner. Such a
        state is materialized periodically to restore accurate size statistics.

        Each checkpoint replaces the previous one and the intermediate shuffle files, so disk usage
        does not grow with the number of steps. Set ``keep_states`` if earlier states are read later.
        """
        steps = 0
        last_materialized_step = 0
        converged = False
        state = self.adopt(state)
        checkpoints = CheckpointManager(self._session)
        if self.passes > 1:
            # As with the edges, a unique column name lets the checkpoint preserve its partitioning.
            partitioned_state = state.withColumnRenamed("id", "_start_id").repartition(
                "_start_id"
            )
            state = checkpoints.add(partitioned_state).toDF(*state.columns)
            stride = 1
        while not converged and steps != max_steps:
            if steps:
                self._make_room(state)
            if joins_itself and steps - last_materialized_step >= _MEASUREMENT_INTERVAL:
                state = materialize(state)
                last_materialized_step = steps
            steps_in_job = (
                stride if max_steps is None else min(stride, max_steps - steps)
            )
            previous_checkpoints = checkpoints
            checkpoints = CheckpointManager(self._session)
            with shuffle_scope(), chained_cuts() as cut_and_cache:
                state = state if steps else cut_plan(state)
                for _ in range(steps_in_job - 1):
                    state = cut_and_cache(step(state))
                state = self._save(step(state), checkpoints)
            if not keep_states:
                previous_checkpoints.clear()
            steps += steps_in_job
            converged = not unfinished(state)
        log.debug("a loop took %d steps", steps)
        return IterationResult(self.hand_back(state), steps, converged)

    def repeat(self, state: DataFrame, step: Step, num_steps: int) -> DataFrame:
        """Apply ``step`` a fixed number of times, checkpointing as ``iterate`` does."""
        return self.iterate(
            state, step, unfinished=lambda _: True, max_steps=num_steps
        ).state

    def unfold(
        self,
        state: DataFrame,
        step: Step,
        emitted: str,
        *,
        unfinished: Test | None = None,
        prune: Step | None = None,
    ) -> DataFrame:
        """Apply ``step`` until no row matches ``emitted``, and return the matches from all steps.

        This suits searches that finalize each row once: a step may drop rows already emitted, so
        they are never shuffled again. Every few steps, one checkpoint stores both the rows emitted
        since the previous one and the latest state, which ``prune`` may then filter. Pass
        ``unfinished`` for searches in which a step may emit nothing.
        """
        unfinished = unfinished or any_row(emitted)
        state = checkpoint(self.adopt(state))
        checkpoints = [state]
        while unfinished(state):
            if len(checkpoints) > 1:
                state = prune(state) if prune else state
                self._make_room(state, UNROLL_LOAD_FACTOR)
            with shuffle_scope(), chained_cuts() as cut_and_cache:
                earlier_states = [
                    state := cut_and_cache(step(state))
                    for _ in range(_UNROLL_STRIDE - 1)
                ]
                latest_state = step(state).selectExpr("*", "true AS _latest")
                checkpoints.append(
                    checkpoint(
                        union_by_name(
                            [latest_state, union_by_name(earlier_states).where(emitted)]
                        )
                    )
                )
            state = checkpoints[-1].where("_latest").drop("_latest")
        log.debug("a loop took %d steps", _UNROLL_STRIDE * (len(checkpoints) - 1))
        return self.hand_back(union_by_name(checkpoints).where(emitted).drop("_latest"))

    def release(self) -> None:
        """Unpersist the partitioned edges and delete their checkpoint."""
        self._cached.unpersist()
        self._layout.clear()

    def _save(self, state: DataFrame, checkpoints: CheckpointManager) -> DataFrame:
        """Compute and checkpoint a state. Spark pushes each pass's id filter down to the edges."""
        if self.passes == 1:
            return checkpoints.add(state)
        bucket = pmod(xxhash64("id"), lit(self.passes))
        return union_by_name(
            checkpoints.add(state.where(bucket == i)) for i in range(self.passes)
        )

    def _lay_out(self, edges: DataFrame, num_partitions: int) -> None:
        self.partitions = num_partitions
        self._session.conf.set(SHUFFLE_PARTITIONS, num_partitions)
        # The optimizer may drop an alias that restores a column's earlier name, and the checkpoint
        # would then lose its partitioning. Column names that no input uses prevent that.
        key_aliases = {key: f"_pinned_{num_partitions}_{key}" for key in self._keys}
        partitioned_df = edges.withColumnsRenamed(key_aliases).repartition(
            *key_aliases.values()
        )
        self._layout = CheckpointManager(self._session)
        self._cached = self._layout.add(
            partitioned_df.sortWithinPartitions(*key_aliases.values())
        ).persist()
        self.edges = self._cached.toDF(*edges.columns)

    def _make_room(self, state: DataFrame, load: float = 1) -> None:
        """Repartition the edges, with 2x headroom, if the state has outgrown its partitions."""
        weighted_rows = state.count() * load
        if weighted_rows > self.partitions * self._rows_per_task:
            previous_edges = self._cached
            previous_checkpoints = self._layout
            self._lay_out(self.edges, self._partitions_for(2 * weighted_rows))
            previous_edges.unpersist()
            previous_checkpoints.clear()

    def _partitions_for(self, num_rows: float) -> int:
        """Return the caller's shuffle partition count, adjusted to avoid tiny or oversized ones."""
        configured = self._caller.conf.get(SHUFFLE_PARTITIONS, None)
        requested = int(configured or self._caller.sparkContext.defaultParallelism)
        useful_parallelism = min(requested, math.ceil(num_rows / _MIN_ROWS_PER_TASK))
        return max(2, useful_parallelism, math.ceil(num_rows / self._rows_per_task))


@contextmanager
def pinned_edges(
    edges: DataFrame,
    *,
    lanes: Sequence[str] = (),
    hot: HotKeys | None = None,
    load: float = 1,
    in_passes: bool = False,
) -> Iterator[PartitionedEdges]:
    """Pre-partition ``edges`` for loops, so that steps shuffle messages but never the edges.

    The edges of a hot source are salted across several partitions. ``lanes`` are additional join
    keys between the frontier and the edges. ``load`` is the cost per edge and step, relative to a
    single number, and sets the initial partition count, which then grows with the state. All
    shuffles in a loop use that partitioning, so a state grouped by ``id`` is already co-partitioned
    for the next step.

    Set ``in_passes`` for wide messages that are grouped by ``id``. On a large graph, a step then
    processes one bucket of recipients at a time, so only one bucket's messages are on disk at once.
    """
    hot = HotKeys.of(edges, "src") if hot is None else hot
    partitioned_edges = PartitionedEdges(edges, lanes, hot, load, in_passes)
    try:
        yield partitioned_edges
    finally:
        partitioned_edges.release()
