"""Greedy maximum coverage: select a few ids that together occur in the most sets.

Computing every id's marginal gain shuffles all sets, so it is not repeated for each selection. One
count yields a *candidate pool* of the top ids. The sets are restricted to that pool, which turns
most of them into duplicates. A count over the deduplicated sets yields a *shortlist*, and a plain
scan computes how its ids overlap. Gains never increase, so selections from the pool or shortlist
are exact as long as they beat the count of the runner-up, the best id left out.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    arrays_overlap,
    col,
    desc,
    explode,
    lit,
)

from graphweft.functions.randomness import seeded_hash_arrays
from graphweft.plans.checkpoints import materialize
from graphweft.plans.settings import get_loop_rows_per_task
from graphweft.plans.shipping import ship_library
from graphweft.plans.squeezing import CompressedInts

# Limits the list of ids that is collected to the driver and inlined into a query plan.
_CANDIDATE_POOL_SIZE = 1024
# Limits the overlap table collected to the driver, which has one row per subset of the shortlist.
_SHORTLIST_SIZE = 16
# Memory needed to count one id, relative to one row of an iterative job.
_COUNTING_LOAD_FACTOR = 2

_Selections = Iterator[tuple[int, int]]


def greedy_max_coverage(sets: DataFrame, max_ids: int) -> dict[int, int]:
    """Return up to ``max_ids`` ids in selection order, each with its number of newly covered sets.

    ``sets`` has one column, an array of distinct ids. Each step selects the id in the most
    uncovered sets, breaking ties by smallest id. Selection stops early once all sets are covered.
    """
    return dict(
        islice(
            _select_greedily(
                sets.toDF("ids"),
                _CANDIDATE_POOL_SIZE,
                _compute_top_gains,
                _select_from_pool,
            ),
            max_ids,
        )
    )


def _select_greedily(
    sets: DataFrame,
    num_candidates: int,
    compute_gains: Callable[[DataFrame], DataFrame],
    select_from: Callable[[DataFrame, Sequence[int]], _Selections],
) -> _Selections:
    """Yield every greedy ``(id, gain)``, considering the top ``num_candidates`` ids at a time."""
    uncovered, selected_ids = sets, []
    while (
        candidates := compute_gains(uncovered)
        .orderBy(desc("gain"), "id")
        .take(num_candidates + 1)
    ):
        for best_id, gain in select_from(
            uncovered, [row.id for row in candidates[:num_candidates]]
        ):
            if any(
                (runner_up_gain, -runner_up_id) > (gain, -best_id)
                for runner_up_id, runner_up_gain in candidates[num_candidates:]
            ):
                break
            selected_ids.append(best_id)
            yield best_id, gain
        uncovered = sets.where(
            ~arrays_overlap("ids", lit(selected_ids).cast("array<bigint>"))
        )


def _compute_top_gains(sets: DataFrame) -> DataFrame:
    """Return ``(id, gain)`` for a superset of the candidate pool and its runner-up.

    Most ids rarely repeat within a task, so partial counts are shuffled as arrays per id bucket.
    """
    spark = sets.sparkSession
    ship_library(spark)
    chunk_size = math.ceil(get_loop_rows_per_task(spark) / _COUNTING_LOAD_FACTOR)
    num_elements = sets.agg(F.sum(array_size("ids"))).first()[0] or 0
    num_buckets = max(2, math.ceil(num_elements / chunk_size))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_id_chunks(batches, chunk_size):
            ids, counts = np.unique(chunk, return_counts=True)
            buckets = (seeded_hash_arrays(0, ids) % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            used_buckets, starts = np.unique(buckets[order], return_index=True)
            payloads = [
                pickle.dumps(
                    [
                        CompressedInts.of(np.diff(ids[indices], prepend=0)),
                        CompressedInts.of(counts[indices]),
                    ]
                )
                for indices in np.split(order, starts[1:])
            ]
            yield pa.record_batch(
                {"bucket": used_buckets.astype(np.int32), "tally": payloads}
            )

    def merge_top_gains(table: pa.Table) -> pa.Table:
        partials = [pickle.loads(payload.as_buffer()) for payload in table["tally"]]
        decoded_ids = np.concatenate(
            [np.cumsum(deltas.values()) for deltas, _ in partials]
        )
        ids, inverse = np.unique(decoded_ids, return_inverse=True)
        gains = np.bincount(
            inverse, np.concatenate([counts.values() for _, counts in partials])
        )
        top_indices = np.argsort(-gains, kind="stable")[: _CANDIDATE_POOL_SIZE + 1]
        return pa.table(
            {"id": ids[top_indices], "gain": gains[top_indices].astype(np.int64)}
        )

    partial_counts = sets.select(col("ids").cast("array<bigint>"))
    partial_counts = partial_counts.mapInArrow(
        count_partition, "bucket INT, tally BINARY"
    )
    by_bucket = partial_counts.repartitionById(num_buckets, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(merge_top_gains, "id BIGINT, gain BIGINT")


def _iter_id_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Flatten batches of sets and yield their ids in chunks of about ``chunk_size``."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch[0].flatten().to_numpy())
        num_buffered += len(buffer[-1])
        if num_buffered >= chunk_size:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _select_from_pool(sets: DataFrame, field: Sequence[int]) -> _Selections:
    """Yield the greedy ``(id, gain)`` selections, restricted to the candidate pool ``field``."""

    def compute_gains(uncovered: DataFrame) -> DataFrame:
        exploded = uncovered.select(explode("ids").alias("id"), "count")
        return exploded.groupBy("id").agg(F.sum("count").alias("gain"))

    id_literals = ", ".join(f"{id_:d}L" for id_ in field)
    restricted = sets.selectExpr(f"filter(ids, id -> id IN ({id_literals})) AS ids")
    return _select_greedily(
        materialize(restricted.groupBy("ids").count()),
        _SHORTLIST_SIZE,
        compute_gains,
        _select_from_shortlist,
    )


def _select_from_shortlist(sets: DataFrame, shortlist: Sequence[int]) -> _Selections:
    """Yield the greedy selections from ``shortlist``, weighting each set by its ``count``."""
    ids = sorted(shortlist)
    overlaps = sets.groupBy(_membership_bitmask(ids)).agg(F.sum("count")).toArrow()
    bitmasks, counts = (column.to_numpy() for column in overlaps.columns)
    membership = (bitmasks[:, None] >> np.arange(len(ids))) & 1
    while (gains := counts @ membership).any():
        best_index = gains.argmax()
        yield ids[best_index], int(gains[best_index])
        counts = counts * (1 - membership[:, best_index])


def _membership_bitmask(ids: Sequence[int]) -> Column:
    return sum(
        array_contains("ids", id_).cast("int") * 2**bit for bit, id_ in enumerate(ids)
    )
