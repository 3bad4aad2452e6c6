"""Random walks over a graph, vectorized with NumPy.

The deduplicated edges are sorted, indexed and split into *blocks*. Walks are grouped in *batches*.
Each block and each batch is a partition, and the number of both scales with the graph. In each
step a batch looks up its sampled edges in the blocks, so the walks themselves are not shuffled.
Lookups are deduplicated per batch, which keeps the many walks at popular accounts from overloading
a block. The edges of an account with a very high out-degree simply span several blocks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession

from graphweft.functions.randomness import seeded_hash_arrays
from graphweft.operators.edges import drop_self_loops
from graphweft.plans.checkpoints import CheckpointManager, cut_plan, materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.packing import partition_by_index
from graphweft.plans.settings import get_loop_rows_per_task
from graphweft.plans.shipping import ship_library
from graphweft.plans.squeezing import CompressedInts

_STEPS_PER_ROUND = 8
_MIN_ROWS_PER_TASK = 500_000
# Memory cost of an edge, and of a walk excluding its ids, relative to one row of a loop.
_EDGE_LOAD, _TRACE_LOAD = 3, 4


class _BlockIndex(NamedTuple):
    """The ids of the non-empty blocks, and the maximum key that each one serves."""

    blocks: list[int]
    last_keys: np.ndarray


class _PendingLookup(NamedTuple):
    """A block or batch awaiting lookup responses. ``places`` maps them back to its row order."""

    asker: Any
    places: np.ndarray
    questions: list[tuple[int, CompressedInts]]


class _WalkBatch(NamedTuple):
    """Equal-length walks, with one row of ``paths`` per step, and finished paths in ``ended``."""

    paths: np.ndarray
    copies: np.ndarray
    ended: list[list[CompressedInts]]


def generate_random_walks(
    ids: DataFrame, edges: DataFrame, per_vertex: int, seed: int
) -> DataFrame:
    """Return one row per walk, with its ids in ``trace``, up to a dead end or a revisited vertex.

    ``ids`` must be materialized. Each id starts ``per_vertex`` walks, numbered from 1. A walk picks
    among the distinct out-neighbours, ignoring self-loops, using the ``seeded_hash`` of its start
    id, walk number and current id.
    """
    spark = ids.sparkSession
    ship_library(spark)
    edges = drop_self_loops(edges).selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst"
    )
    if not (num_edges := edges.count()):
        return ids.selectExpr(
            f"explode(array_repeat(array(bigint(id)), {per_vertex})) AS trace"
        )
    with ExitStack() as stack:

        def checkpoint_rdd(
            rdd: RDD, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
        ) -> CheckpointManager:
            checkpoints = CheckpointManager(spark)
            stack.callback(checkpoints.clear)
            checkpoints.add_cached(rdd, level)
            return checkpoints

        num_tasks = _estimate_task_count(spark, num_edges * _EDGE_LOAD)
        raw_blocks = _pack_partitions(
            edges.repartitionByRange(num_tasks, "src", "dst"),
            num_tasks,
            _deduplicate_pairs,
        )
        num_tasks = _estimate_task_count(
            spark, ids.count() * per_vertex * (1 + _TRACE_LOAD)
        )
        starts = _pack_partitions(
            ids.selectExpr("bigint(id) AS id").repartition(num_tasks, "id"),
            num_tasks,
            _ids,
        )
        previous_checkpoint = checkpoint_rdd(raw_blocks)
        checkpoint_rdd(starts)
        source_index, edge_index, extents = _build_block_indexes(raw_blocks)

        def lookup_edge_ranges(lookups: RDD, merge_fn: Callable[..., Any]) -> RDD:
            requests = _route_requests(lookups, raw_blocks)
            return _resolve_lookups(
                lookups,
                requests,
                raw_blocks,
                partial(_get_edge_ranges, extents),
                merge_fn,
            )

        dst_lookups = raw_blocks.mapValues(
            lambda pairs: _build_lookup(pairs[1], pairs[1], source_index)
        )
        blocks = lookup_edge_ranges(dst_lookups, _build_block)
        checkpoint_rdd(blocks, StorageLevel.MEMORY_AND_DISK_DESER)
        draw = partial(_sample_next_edges, seed, edge_index)
        starts = starts.mapValues(lambda ids: _build_lookup(ids, ids, source_index))
        walk_batches = lookup_edge_ranges(
            starts, partial(_start_walks, draw, per_vertex)
        )
        finished_dfs = []
        while True:
            walk_batches = _run_walk_round(
                walk_batches,
                blocks,
                partial(_edges, extents),
                partial(_advance_walks, draw),
            )
            stack.callback(walk_batches.unpersist)
            finished_dfs.append(materialize(_get_finished_walks(spark, walk_batches)))
            if not (load := walk_batches.values().map(_estimate_load).sum()):
                return union_by_name(finished_dfs)
            active_batches = _rebatch_walks(
                walk_batches, _estimate_task_count(spark, load), edge_index
            )
            latest_checkpoint = checkpoint_rdd(active_batches)
            previous_checkpoint.clear()
            walk_batches.unpersist()
            walk_batches, previous_checkpoint = active_batches, latest_checkpoint


def _estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    return max(
        2, useful_parallelism, math.ceil(num_rows / get_loop_rows_per_task(spark))
    )


def _pack_partitions(
    df: DataFrame,
    num_partitions: int,
    pack_fn: Callable[[Iterable[pa.RecordBatch]], Any],
) -> RDD:
    """Return one ``(partition id, pack_fn(batches))`` pair per non-empty partition."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (packed := pack_fn(batches)).size:
            item = TaskContext.get().partitionId(), packed
            yield pa.record_batch({"item": [pickle.dumps(item)]})

    serialized_rdd = cut_plan(df.mapInArrow(serialize_partition, "item BINARY")).rdd
    return partition_by_index(
        serialized_rdd.map(lambda row: pickle.loads(row[0])), num_partitions
    )


def _ids(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    return np.sort(
        pa.chunked_array([batch["id"] for batch in batches], pa.int64()).to_numpy()
    )


def _deduplicate_pairs(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Return sorted distinct edges as a src row and a dst row, deduplicating each batch first."""

    def deduplicate(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs.take(np.lexsort(pairs[::-1]), axis=1)
        is_new = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
        return np.hstack([pairs[:, :1], pairs[:, 1:].compress(is_new, axis=1)])

    chunks = (deduplicate(np.stack([batch["src"], batch["dst"]])) for batch in batches)
    return deduplicate(np.hstack([np.empty((2, 0), np.int64), *chunks]))


def _build_block_indexes(
    raw_blocks: RDD,
) -> tuple[_BlockIndex, _BlockIndex, dict[int, tuple[int, int]]]:
    """Return block indexes keyed by source id and by edge offset, and the extent of each block.

    An extent is the offset of the block's first edge and the end offset of its last source's edges.
    """

    def summarize_block(pairs: np.ndarray) -> tuple[int, int, int, int]:
        sources = pairs[0]
        return (
            len(sources),
            sources[0],
            np.count_nonzero(sources == sources[0]),
            sources[-1],
        )

    summaries = dict(sorted(raw_blocks.mapValues(summarize_block).collect()))
    sizes, first_sources, first_source_counts, last_sources = np.array(
        [*summaries.values()], np.int64
    ).T
    ends = np.cumsum(sizes)
    starts = ends - sizes
    end_blocks = np.searchsorted(first_sources, last_sources, "right") - 1
    last_source_ends = np.maximum(
        ends, starts[end_blocks] + first_source_counts[end_blocks]
    )
    extents = dict(zip(summaries, zip(starts.tolist(), last_source_ends.tolist())))
    return (
        _BlockIndex([*summaries], last_sources),
        _BlockIndex([*summaries], ends - 1),
        extents,
    )


def _build_lookup(
    requester: Any, keys: np.ndarray, directory: _BlockIndex
) -> _PendingLookup:
    """Split the distinct ``keys`` into one delta-encoded request per block that serves them."""
    keys, inverse = np.unique(keys, return_inverse=True)
    keys_by_block = np.split(
        keys, np.searchsorted(keys, directory.last_keys[:-1], "right")
    )
    requests = [
        (block_id, CompressedInts.of(np.diff(block_keys, prepend=0)))
        for block_id, block_keys in zip(directory.blocks, keys_by_block, strict=True)
        if len(block_keys)
    ]
    return _PendingLookup(requester, inverse.astype(np.int32), requests)


def _route_requests(lookups: RDD, blocks: RDD) -> RDD:
    """Shuffle each request in ``lookups``, tagged with its sender, to its block's partition."""

    def key_by_block(item: tuple[int, _PendingLookup]) -> list:
        return [(block_id, (item[0], deltas)) for block_id, deltas in item[1].questions]

    return partition_by_index(lookups.flatMap(key_by_block), blocks.getNumPartitions())


def _resolve_lookups(
    lookups: RDD,
    requests: RDD,
    blocks: RDD,
    lookup_fn: Callable[..., Any],
    merge_fn: Callable[..., Any],
) -> RDD:
    """Serve requests with ``lookup_fn``, then apply ``merge_fn`` to each requester and its results."""

    def serve_requests(items: Iterator) -> Iterator:
        block_id, block = next(items, (None, None))
        for _, (sender, deltas) in items:
            columns = lookup_fn(block_id, block, np.cumsum(deltas.values()))
            yield sender, (block_id, [CompressedInts.of(column) for column in columns])

    def merge_responses(items: Iterator) -> Iterator:
        if (first := next(items, None)) is None:
            return
        partition_id, lookup = first
        if responses := sorted(
            (response for _, response in items), key=lambda response: response[0]
        ):
            column_chunks = zip(*(columns for _, columns in responses), strict=True)
            columns = (
                np.concatenate([chunk.values() for chunk in chunks])
                for chunks in column_chunks
            )
            yield partition_id, merge_fn(
                lookup.asker, *(column.take(lookup.places) for column in columns)
            )
        else:
            yield first

    # Co-partitioned RDDs are unioned partition by partition, in the order given.
    union = lookups.context.union
    responses = union([blocks, requests]).mapPartitions(serve_requests)
    responses = partition_by_index(responses, lookups.getNumPartitions())
    return union([lookups, responses]).mapPartitions(
        merge_responses, preservesPartitioning=True
    )


def _get_edge_ranges(
    extents: dict, number: int, pairs: np.ndarray, ids: np.ndarray
) -> list[np.ndarray]:
    """Return the first edge offset and the out-degree of each of ``ids``."""
    block_start, last_source_end = extents[number]
    starts, ends = (
        block_start + np.searchsorted(pairs[0], ids, side) for side in ("left", "right")
    )
    return [starts, np.where(ids == pairs[0, -1], last_source_end, ends) - starts]


def _build_block(followees: np.ndarray, *choices: np.ndarray) -> list[np.ndarray]:
    """Return each edge's destination and that destination's ``_get_edge_ranges`` columns."""
    return [
        followees,
        *(column.astype(np.min_scalar_type(column.max())) for column in choices),
    ]


def _edges(
    extents: dict, number: int, block: list, numbers: np.ndarray
) -> list[np.ndarray]:
    return [column[numbers - extents[number][0]] for column in block]


def _start_walks(
    draw: Callable[..., _PendingLookup],
    per_vertex: int,
    ids: np.ndarray,
    *choices: np.ndarray,
) -> _PendingLookup:
    walk_numbers = np.arange(1, per_vertex + 1).astype(np.min_scalar_type(per_vertex))
    batch = _WalkBatch(
        np.empty((0, len(ids) * per_vertex), np.int64),
        np.tile(walk_numbers, len(ids)),
        [],
    )
    return _advance_walks(
        draw, batch, *(np.repeat(column, per_vertex) for column in (ids, *choices))
    )


def _advance_walks(
    draw: Callable[..., _PendingLookup],
    party: _WalkBatch,
    ids: np.ndarray,
    firsts: np.ndarray,
    options: np.ndarray,
) -> _PendingLookup:
    """Advance each walk to its next id. A walk stops at a dead end or before revisiting an id."""
    revisited = (party.paths == ids).any(axis=0)

    def extend_paths(walk_indices: np.ndarray) -> np.ndarray:
        return np.vstack([party.paths.take(walk_indices, axis=1), ids[walk_indices]])

    dead_ends, active = (
        np.flatnonzero(~revisited & mask) for mask in (options == 0, options > 0)
    )
    newly_finished = party.paths.compress(revisited, axis=1), extend_paths(dead_ends)
    finished = party.ended + [
        [CompressedInts.of(row) for row in paths]
        for paths in newly_finished
        if paths.size
    ]
    next_batch = _WalkBatch(extend_paths(active), party.copies[active], finished)
    return draw(next_batch, firsts[active], options[active])


def _sample_next_edges(
    seed: int,
    directory: _BlockIndex,
    party: _WalkBatch,
    firsts: np.ndarray,
    options: np.ndarray,
) -> _PendingLookup:
    hashes = seeded_hash_arrays(
        seed, party.paths[0], party.copies.astype(np.int32), party.paths[-1]
    )
    return _build_lookup(party, firsts + hashes % options, directory)


def _run_walk_round(
    walk_batches: RDD,
    blocks: RDD,
    lookup_fn: Callable[..., Any],
    advance_fn: Callable[..., _PendingLookup],
) -> RDD:
    """Run one round and return the cached batches. At most the last two steps are cached at once."""
    previous = None
    walk_batches = walk_batches.persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(_STEPS_PER_ROUND):
        requests = _route_requests(walk_batches, blocks)
        # This computes the previous step and, unlike ``RDD.isEmpty``, avoids a pass through Python.
        finished = requests._jrdd.isEmpty()
        if previous is not None:
            walk_batches.cleanShuffleDependencies()
            previous.unpersist()
        if finished:
            return walk_batches
        previous = walk_batches
        walk_batches = _resolve_lookups(
            walk_batches, requests, blocks, lookup_fn, advance_fn
        )
        walk_batches.persist(StorageLevel.MEMORY_AND_DISK)
    walk_batches._jrdd.count()
    walk_batches.cleanShuffleDependencies()
    previous.unpersist()
    return walk_batches


def _estimate_load(asking: _PendingLookup) -> int:
    walk_length, num_walks = asking.asker.paths.shape
    return num_walks * (walk_length + _TRACE_LOAD)


def _rebatch_walks(
    walk_batches: RDD, num_partitions: int, directory: _BlockIndex
) -> RDD:
    """Repartition the active walks into ``num_partitions`` new batches."""
    num_splits = math.ceil(num_partitions / walk_batches.getNumPartitions())

    def split_batch(item: tuple[int, _PendingLookup]) -> Iterator:
        batch_id, (batch, inverse, requests) = item
        if requests:
            sampled_edges = np.concatenate(
                [np.cumsum(deltas.values()) for _, deltas in requests]
            )[inverse]
            for split in range(num_splits):
                columns = (batch.paths, batch.copies, sampled_edges)
                yield (batch_id * num_splits + split) % num_partitions, [
                    c[..., split::num_splits] for c in columns
                ]

    def merge_splits(number: int, items: Iterable) -> Iterator:
        if splits := [columns for _, columns in items]:
            paths, walk_numbers, sampled_edges = (
                np.hstack(column) for column in zip(*splits, strict=True)
            )
            yield number, _build_lookup(
                _WalkBatch(paths, walk_numbers, []), sampled_edges, directory
            )

    repartitioned = partition_by_index(
        walk_batches.flatMap(split_batch), num_partitions
    )
    return repartitioned.mapPartitionsWithIndex(
        merge_splits, preservesPartitioning=True
    )


def _get_finished_walks(spark: SparkSession, walk_batches: RDD) -> DataFrame:
    def deserialize_walks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch[0]):
            walks = np.column_stack(
                [row.values() for row in pickle.loads(payload.as_buffer())]
            )
            offsets = np.arange(0, walks.size + 1, walks.shape[1], dtype=np.int32)
            yield pa.record_batch(
                {"trace": pa.ListArray.from_arrays(offsets, walks.ravel())}
            )

    finished_rdd = walk_batches.flatMap(
        lambda item: ((pickle.dumps(rows),) for rows in item[1].asker.ended)
    )
    return spark.createDataFrame(finished_rdd, "paths BINARY").mapInArrow(
        deserialize_walks, "trace ARRAY<BIGINT>"
    )
