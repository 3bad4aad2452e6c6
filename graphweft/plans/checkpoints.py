"""Lineage truncation that survives executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from graphweft.plans.filesystem import delete_at_exit, delete_now, join_path
from graphweft.plans.sessions import create_isolated_session, rebind_to_session

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)
_closed_plans: ContextVar[list[DataFrame] | None] = ContextVar(
    "closed_plans", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="graphweft-")
    if not current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_dir(spark), "graphweft", f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``rows``, preserving its partitions."""
    return _close(rows, eager=True)


def cut_plan(rows: DataFrame) -> DataFrame:
    """Truncate the query plan of ``rows`` with a lazy checkpoint, without executing it.

    Downstream plans see a single leaf node and share its shuffles. Spark writes only the last
    checkpoint of a chain, so several steps can run as one job that ends in ``checkpoint``.

    Do not self-join the result without a shuffle on one side. One task would run the truncated
    plan twice concurrently, and both runs of a sort-merge join would share the same sorter.
    """
    return _close(rows, eager=False)


@contextmanager
def shuffle_scope() -> Iterator[None]:
    """On exit, delete the shuffle files of the block's ``cut_plan`` and ``checkpoint`` calls.

    Spark would otherwise keep them until garbage collection finds them unused, which can take many
    iterations. A shuffle that is needed again is recomputed. Adaptive plans are left to Spark.
    """
    tracked_dfs: list[DataFrame] = []
    token = _closed_plans.set(tracked_dfs)
    try:
        yield
    finally:
        _closed_plans.reset(token)
    for df in tracked_dfs:
        _cleanup_shuffles(df)


class CheckpointManager:
    """Creates and cleans up temporary checkpoints."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []
        self._cached: list[RDD] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and delete the shuffle files used to compute it."""
        with shuffle_scope():
            checkpointed_df = checkpoint(rows)
        self._own(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    def add_cached(
        self, rdd: RDD, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
    ) -> int:
        """Cache and checkpoint an RDD, and return its element count."""
        get_shared_dir(self._spark)
        rdd.persist(level).checkpoint()
        count = rdd.count()
        self._own(rdd.getCheckpointFile())
        self._cached.append(rdd)
        return count

    def clear(self) -> None:
        """Delete the checkpoints created so far. They must not be read afterwards."""
        while self._cached:
            self._cached.pop().unpersist()
        while self._folders:
            delete_now(self._spark, self._folders.pop())

    def _own(self, checkpoint_dir: str) -> None:
        delete_at_exit(self._spark, checkpoint_dir)
        self._folders.append(checkpoint_dir)


@contextmanager
def chained_cuts() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``cut_plan`` that lazily caches its results until the block exits.

    Without caching, a state that is not shuffled would be recomputed by every later step of its
    chain. The RDD lineage is retained, so a lost cache block is simply recomputed.
    """
    with ExitStack() as stack:

        def cut_and_cache(rows: DataFrame) -> DataFrame:
            truncated_df = cut_plan(rows)
            # Persisting the DataFrame would convert its rows to columnar format and back.
            jvm_rdd = truncated_df._jdf.queryExecution().analyzed().rdd()
            sc = rows.sparkSession.sparkContext
            jvm_rdd.persist(sc._getJavaStorageLevel(StorageLevel.MEMORY_AND_DISK_DESER))
            stack.callback(jvm_rdd.unpersist, False)
            return truncated_df

        yield cut_and_cache


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    Unlike a checkpoint, the table is compressed, supports column pruning and has accurate size
    statistics, so it suits large intermediate results that several plans read. It is deleted when
    the application or the enclosing ``scratch_scope`` exits.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    delete_at_exit(spark, path)
    if (scratch_paths := _scratch_tables.get()) is not None:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table and delete the shuffle files used to compute it."""
    spark = rows.sparkSession
    return materialize(
        rebind_to_session(rows, create_isolated_session(spark, _SHUFFLE_CLEANUP_CONF)),
        reader=spark,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Write out any results first."""
    paths: list[str] = []
    token = _scratch_tables.set(paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in paths:
            delete_now(spark, path)


def _close(rows: DataFrame, eager: bool) -> DataFrame:
    get_shared_dir(rows.sparkSession)
    if (tracked_dfs := _closed_plans.get()) is not None:
        tracked_dfs.append(rows)
    return rows.checkpoint(eager)


def _cleanup_shuffles(rows: DataFrame) -> None:
    # ``RDD.cleanShuffleDependencies`` would traverse every lineage path through all earlier steps.
    cleaner = rows.sparkSession.sparkContext._jsc.sc().cleaner()
    plans = [rows._jdf.queryExecution().executedPlan()] if cleaner.isDefined() else []
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "Exchange":
            cleaner.get().doCleanupShuffle(plan.shuffleId(), True)
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
