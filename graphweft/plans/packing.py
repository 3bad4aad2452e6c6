"""Edges packed into arrays, for iterative algorithms with many computationally cheap supersteps.

Vertices are hash-partitioned into *blocks*, whose number grows with the graph. A block is one
partition, holding its vertex ids and their outgoing edges. A superstep combines each block with its
state and the message packets (``letters``) shuffled to it, so Spark handles one record per pair of
blocks instead of one row per edge. RDDs are used because a DataFrame that passed through Python
would be reshuffled in every superstep.

The edges of a hub (a high-degree vertex) are spread across all blocks. Each block holds a replica
of the hub's state and receives all of its messages.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from graphweft.plans.checkpoints import CheckpointManager, cut_plan
from graphweft.plans.frames import union_by_name
from graphweft.plans.iteration import log
from graphweft.plans.sessions import create_isolated_session, rebind_to_session
from graphweft.plans.settings import SHUFFLE_PARTITIONS, get_loop_rows_per_task
from graphweft.plans.shipping import ship_library
from graphweft.plans.skew import HotKeys

Arrays = dict[str, np.ndarray]

STRIDE = 5

_STEPS_PER_CHECKPOINT = 10
_MIN_EDGES_PER_BLOCK = 150_000
# Blocks live in Python worker memory and cannot spill, so they are smaller than row partitions.
_BLOCK_LOAD_FACTOR = 5
_BLOCK, _STATE, _LETTER = range(3)


@dataclass(frozen=True)
class Block:
    """A graph partition in compressed sparse row (CSR) form, with vertices sorted by id.

    The outgoing edges of vertex ``i`` are ``starts[i]:starts[i + 1]``. Each edge points to a
    *slot*, with one slot per distinct destination. Slots are grouped into *parts* delimited by
    ``bounds``: one per destination block, plus a final one for the hubs. ``recipients`` maps the
    slots of each (sending block, part) to local vertex indices. ``own`` is false for hub replicas.
    ``totals`` is each vertex's total outgoing weight, for the algorithms that need it.
    """

    number: int
    ids: np.ndarray
    starts: np.ndarray
    slots: np.ndarray
    weights: np.ndarray | None
    bounds: np.ndarray
    recipients: dict[tuple[int, int], np.ndarray] | None = None
    own: np.ndarray | None = None
    totals: np.ndarray | None = None

    def leaving(self, vertex_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return source and edge indices for the out-edges of the vertices in ``vertex_mask``."""
        sources = np.flatnonzero(vertex_mask)
        ends = self.starts[sources + 1]
        degrees = ends - self.starts[sources]
        edge_indices = np.arange(degrees.sum()) + np.repeat(
            ends - np.cumsum(degrees), degrees
        )
        return np.repeat(sources, degrees), edge_indices

    def readers(self, part: int) -> Iterable[int]:
        """Return the ids of the blocks that receive the messages for ``part``."""
        num_blocks = len(self.bounds) - 2
        return range(num_blocks) if part == num_blocks else [part]


class MessageBatch(NamedTuple):
    """A batch of messages whose ``values`` are keyed by state column name.

    When sending, ``to`` holds distinct slots in ascending order. On receipt, it holds local vertex
    indices.
    """

    to: np.ndarray
    values: Arrays


SendFn = Callable[[Block, Arrays], MessageBatch]
ReceiveFn = Callable[[Block, Arrays, MessageBatch], Arrays]
PrepareFn = Callable[[Block], Block]

# A block's state and its (destination block id, packet) pairs. Each packet starts with a header.
_BlockOutput = tuple[Any, list[tuple[int, Any]]]


def take_arrays(arrays: Arrays, indices: np.ndarray | slice) -> Arrays:
    """Select the same ``indices`` from every array."""
    return {name: values[indices] for name, values in arrays.items()}


def partition_by_index(rdd: RDD, num_partitions: int) -> RDD:
    """Partition ``(index, value)`` pairs by index, ready for a partitioner-aware union."""
    partitioned = rdd.partitionBy(num_partitions)
    # Both serializers read the same batches, but a union would reserialize them in an extra pass.
    rewrapped = RDD(partitioned._jrdd, rdd.context, rdd.context.serializer)
    rewrapped.partitioner = partitioned.partitioner
    return rewrapped


class PackedEdges:
    """The blocks of a graph, and the state of the most recently started loop over them."""

    def __init__(
        self,
        edges: DataFrame,
        ids: DataFrame,
        hot: HotKeys,
        load: float,
        prepare: PrepareFn | None,
    ) -> None:
        self._caller = spark = edges.sparkSession
        ship_library(spark)
        num_rows = max(hot.rows, ids.count())
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_rows // _MIN_EDGES_PER_BLOCK
        )
        num_blocks = max(
            2,
            parallelism,
            math.ceil(
                num_rows * load * _BLOCK_LOAD_FACTOR / get_loop_rows_per_task(spark)
            ),
        )
        # Adaptive query execution would coalesce several blocks into one task.
        settings = {
            "spark.sql.adaptive.enabled": "false",
            SHUFFLE_PARTITIONS: str(num_blocks),
        }
        self._session = create_isolated_session(spark, settings)
        self._count = num_blocks
        self._hot = hot
        self._layout = CheckpointManager(spark)
        self._saved = CheckpointManager(spark)
        self._steps = 0
        self.blocks = self._lay_out(
            rebind_to_session(edges, self._session), ids.select("id"), prepare
        )

    def begin(
        self, initial_df: DataFrame, send: SendFn, lane_col: str | None = None
    ) -> None:
        """Initialize the vertex state from ``initial_df`` and send the first messages.

        State columns must be numeric or boolean, without nulls. Vertices missing from
        ``initial_df`` start with zeros. An extra ``reached`` array marks the initial vertices and
        all that received a message in an earlier superstep. Each distinct value of the
        low-cardinality ``lane_col`` is a *lane*: an independent run with its own state and messages.
        """
        self._columns, self._lane = initial_df.drop(lane_col or "").dtypes, lane_col
        lanes = (
            [value for (value,) in initial_df.select(lane_col).distinct().collect()]
            if lane_col
            else [None]
        )

        def init_block(block: Block, rows: Arrays, letters: list) -> _BlockOutput:
            lane_rows = {
                key: take_arrays(rows, rows[lane_col] == key) if lane_col else rows
                for key in lanes
            }
            return _send_messages(
                block,
                {
                    key: _build_block_state(block, lane_rows[key], lane_col)
                    for key in lanes
                },
                send,
            )

        def serialize_state(key: tuple, rows: pa.Table) -> pa.Table:
            return _pickle_to_table(
                [(key[0].as_py(), (_STATE, _table_to_arrays(rows)))]
            )

        initial_rdd = self._placed(
            self._dealt(initial_df).applyInArrow(serialize_state, "items BINARY")
        )
        self._save(self._post(init_block, self.blocks, initial_rdd))
        initial_rdd.cleanShuffleDependencies()

    def advance(self, receive_fns: Sequence[ReceiveFn], send: SendFn) -> None:
        """Run one superstep per receive function: merge its output into the state, then ``send``.

        Every few supersteps, a reliable checkpoint replaces the previous one.
        """
        for batch in batched(receive_fns, STRIDE):
            states, message_rdds = [self._state], []
            for receive in batch:
                message_rdds.append(self._delivered(states[-1]))
                state = self._post(
                    partial(_run_superstep, receive, send),
                    self.blocks,
                    states[-1],
                    message_rdds[-1],
                )
                states.append(state.persist(StorageLevel.MEMORY_AND_DISK))
            self._save(states.pop())
            for state, message_rdd in zip(
                reversed(states), reversed(message_rdds), strict=True
            ):
                message_rdd.cleanShuffleDependencies()
                state.unpersist()
        self._steps += len(receive_fns)

    def summed_waves(
        self,
        initial_value: float,
        send: Callable[[Block, np.ndarray], MessageBatch],
        receive: Callable[[Block, MessageBatch], np.ndarray],
    ) -> DataFrame:
        """Propagate deltas until no messages remain and return their sums as ``(id, total)``.

        Every vertex starts with a delta of ``initial_value``. Later deltas depend only on incoming
        messages, so a superstep just maps messages to messages. The totals are read and written
        once per checkpoint.
        """

        def init_block(block: Block, *_: Any) -> _BlockOutput:
            delta = np.full(len(block.ids), initial_value)
            return {None: {"total": delta}}, _letters(block, 0, send(block, delta))

        def propagate(step: int, block: Block, _: None, letters: list) -> _BlockOutput:
            if not letters:
                return None, []
            return None, _letters(
                block,
                step,
                send(block, receive(block, _merge_messages(block, letters))),
            )

        def accumulate_totals(
            block: Block, states: dict[Any, Arrays], letters: list
        ) -> _BlockOutput:
            total, outgoing = states[None]["total"], []
            for step, incoming in groupby(letters, key=lambda packet: packet[0][0]):
                delta = receive(block, _merge_messages(block, incoming))
                total = total + delta
                if step == _STEPS_PER_CHECKPOINT - 1:
                    outgoing = _letters(block, 0, send(block, delta))
            return {None: {"total": total}}, outgoing

        def select_owned_vertices(block: Block, state: Arrays) -> Arrays:
            return take_arrays({"id": block.ids} | state, block.own)

        self._lane = None
        self._save(self._post(init_block, self.blocks))
        while self.sending():
            message_rdds = [self._delivered(self._state)]
            for step in range(1, _STEPS_PER_CHECKPOINT):
                step_output = self._post(
                    partial(propagate, step), self.blocks, message_rdds[-1]
                )
                message_rdds.append(self._delivered(step_output))
            self._save(
                self._post(accumulate_totals, self.blocks, self._state, *message_rdds)
            )
            message_rdds[-1].cleanShuffleDependencies()
            self._steps += _STEPS_PER_CHECKPOINT
        return self.table(select_owned_vertices, "id BIGINT, total DOUBLE")

    def sending(self) -> bool:
        """Return whether any messages are pending."""
        return self._letters > 0

    def rows(self) -> DataFrame:
        """Return the state of the reached vertices, with the columns passed to ``begin``."""
        names = [name for name, _ in self._columns]

        def select_reached_vertices(block: Block, state: Arrays) -> Arrays:
            columns = state | {"id": block.ids}
            return take_arrays(
                {name: columns[name] for name in names}, block.own & state["reached"]
            )

        return self.table(
            select_reached_vertices, ", ".join(map(" ".join, self._columns))
        )

    def table(
        self, select_fn: Callable[[Block, Arrays], Arrays], schema: str
    ) -> DataFrame:
        """Apply ``select_fn`` to every block and state, appending the lane column if there is one.

        The next superstep invalidates the result.
        """
        return self._unpacked(self._state, select_fn, schema)

    def edge_table(
        self,
        select_fn: Callable[[Block, Arrays, Arrays], Arrays],
        schema: str,
        far: Sequence[str],
    ) -> DataFrame:
        """Like ``table``, but also pass each slot's destination ``id`` and ``far`` state arrays."""
        dst_states = self._delivered(
            self._post(partial(_send_vertex_states, far), self.blocks, self._state)
        )
        paired = self._post(_attach_dst_states, self.blocks, self._state, dst_states)
        return self._unpacked(
            paired,
            lambda block, endpoint_states: select_fn(block, *endpoint_states),
            schema,
        )

    def release(self) -> None:
        """Release the stored blocks and state."""
        log.debug("a loop took %d steps", self._steps)
        self._layout.clear()
        self._saved.clear()

    def _lay_out(
        self, edges: DataFrame, ids: DataFrame, prepare: PrepareFn | None
    ) -> RDD:
        num_blocks = self._count
        hubs = np.array(sorted(self._hot.shards), np.int64)
        salted_block = pmod(
            xxhash64(spark_partition_id(), "dst"), lit(num_blocks)
        ).cast("int")
        block = when(self._hot.holds("src"), salted_block).otherwise(self._part("src"))
        edges = edges.withColumns({"block": block, "part": self._part("dst")})

        def build_partial(
            key: tuple, out_edges: pa.Table, vertices: pa.Table
        ) -> pa.Table:
            partial_block, packets = _build_partial_block(
                key[0].as_py(),
                num_blocks,
                _table_to_arrays(out_edges),
                _table_to_arrays(vertices),
            )
            outgoing = ((dst_block, (_LETTER, packet)) for dst_block, packet in packets)
            return _pickle_to_table(
                [(partial_block.number, (_BLOCK, partial_block)), *outgoing]
            )

        def finalize_partition(records: Iterable) -> Iterator:
            partial_block, _, packets = _unpack_partition(records)
            block = _finalize_block(hubs, partial_block, packets)
            yield block.number, (_BLOCK, prepare(block) if prepare else block)

        cogrouped = self._by_block(edges).cogroup(self._dealt(ids))
        partial_blocks = self._placed(
            cogrouped.applyInArrow(build_partial, "items BINARY")
        )
        blocks = partial_blocks.mapPartitions(
            finalize_partition, preservesPartitioning=True
        )
        # Every superstep reads the blocks, so keep them uncompressed while they fit in memory.
        self._layout.add_cached(blocks, StorageLevel.MEMORY_AND_DISK_DESER)
        partial_blocks.cleanShuffleDependencies()
        return blocks

    def _part(self, key: str) -> Column:
        block_id = pmod(xxhash64(key), lit(self._count)).cast("int")
        return when(self._hot.holds(key), self._count).otherwise(block_id)

    def _dealt(self, vertices: DataFrame) -> GroupedData:
        """Group vertices by block, replicating hubs. A null row gives every block a group."""
        all_blocks = sequence(lit(0), lit(self._count - 1))
        block_ids = when(self._hot.holds("id"), all_blocks).otherwise(
            array(self._part("id"))
        )
        assigned = rebind_to_session(vertices, self._session).withColumn(
            "block", explode(block_ids)
        )
        placeholders = self._session.range(0, self._count, 1, 1).selectExpr(
            "int(id) AS block"
        )
        return self._by_block(union_by_name([assigned, placeholders]))

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._count, "block").groupBy("block")

    def _placed(self, pickled_df: DataFrame) -> RDD:
        # Taking the RDD directly would leave the plan out of Spark's query history.
        rows = cut_plan(pickled_df).rdd
        return partition_by_index(
            rows.flatMap(lambda row: pickle.loads(row[0])), self._count
        )

    def _delivered(self, step_output: RDD) -> RDD:
        """Shuffle the packets in ``step_output`` to the partitions of their destination blocks."""

        def key_by_destination(records: Iterable) -> Iterator:
            return (
                (value[0], (_LETTER, value[1]))
                for block_id, value in records
                if block_id is None
            )

        return partition_by_index(
            step_output.mapPartitions(key_by_destination), self._count
        )

    def _post(
        self, compute: Callable[[Block, Any, list], _BlockOutput], *inputs: RDD
    ) -> RDD:
        """Run ``compute`` on each block, emitting its new state and unkeyed outgoing packets."""

        def process_partition(records: Iterable) -> Iterator:
            block, state, packets = _unpack_partition(records)
            state, packets = compute(block, state, packets)
            yield block.number, (_STATE, state)
            yield from ((None, packet) for packet in packets)

        # Co-partitioned RDDs are unioned partition by partition, without a shuffle.
        combined = self._caller.sparkContext.union(list(inputs))
        return combined.mapPartitions(process_partition, preservesPartitioning=True)

    def _save(self, state: RDD) -> None:
        checkpoints = CheckpointManager(self._caller)
        self._letters = checkpoints.add_cached(state) - self._count
        self._saved.clear()
        self._state, self._saved = state, checkpoints

    def _unpacked(
        self, state: RDD, select_fn: Callable[..., Arrays], schema: str
    ) -> DataFrame:
        lane_col = self._lane

        def serialize_batches(records: Iterable) -> Iterator[tuple[bytes]]:
            block, states, _ = _unpack_partition(records)
            for key in states:
                batch = pa.record_batch(select_fn(block, states[key]))
                batch = (
                    batch.append_column(lane_col, pa.repeat(key, len(batch)))
                    if lane_col
                    else batch
                )
                yield (pickle.dumps(batch),)

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(cell.as_buffer()) for batch in batches for cell in batch[0]
            )

        serialized = self._caller.sparkContext.union(
            [self.blocks, state]
        ).mapPartitions(serialize_batches)
        schema += f", {lane_col} BIGINT" if lane_col else ""
        return self._caller.createDataFrame(serialized, "content BINARY").mapInArrow(
            deserialize_batches, schema
        )


@contextmanager
def packed_edges(
    edges: DataFrame,
    ids: DataFrame,
    *,
    hot: HotKeys | None = None,
    load: float = 1,
    prepare: PrepareFn | None = None,
) -> Iterator[PackedEdges]:
    """Pack ``(src, dst)`` edges, with an optional ``weight``, for array-based iteration.

    ``ids`` must contain every vertex that a loop will start from, and be cheap to read. ``hot``
    identifies the source vertices that are hubs, and a ``load`` above 1 makes blocks smaller to fit
    a wide state. ``prepare`` is applied once to each block. Materialize the results before leaving
    the ``with`` block.
    """
    packed = PackedEdges(
        edges, ids, HotKeys.of(edges, "src") if hot is None else hot, load, prepare
    )
    try:
        yield packed
    finally:
        packed.release()


def _pickle_to_table(records: list) -> pa.Table:
    return pa.table({"items": [pickle.dumps(records)]})


def _unpack_partition(records: Iterable) -> tuple[Block, Any, list]:
    """Return a partition's block, state and packets. Packets are sorted so hub replicas agree."""
    by_kind = {_BLOCK: [], _STATE: [None], _LETTER: []}
    for block_id, (kind, payload) in records:
        if block_id is not None:
            by_kind[kind].append(payload)
    return (
        by_kind[_BLOCK][0],
        by_kind[_STATE][-1],
        sorted(by_kind[_LETTER], key=lambda packet: packet[0]),
    )


def _table_to_arrays(table: pa.Table) -> Arrays:
    table = table.drop_columns("block").drop_null()
    return {name: table[name].to_numpy() for name in table.column_names}


def _sorted_unique(*ids: np.ndarray) -> np.ndarray:
    sorted_ids = np.sort(np.concatenate(ids))
    return np.append(sorted_ids[:1], sorted_ids[1:][sorted_ids[1:] != sorted_ids[:-1]])


def _build_partial_block(
    block_id: int, num_blocks: int, edges: Arrays, vertices: Arrays
) -> _BlockOutput:
    """Build a block without ``recipients``, and packets listing the vertex ids of its slots."""
    edges = take_arrays(edges, np.argsort(edges["src"]))
    ids = _sorted_unique(edges["src"], vertices["id"])
    starts = np.append(np.searchsorted(edges["src"], ids), len(edges["src"])).astype(
        np.int32
    )
    dst_ids, dst_indices = np.unique(edges["dst"], return_inverse=True)
    parts, slots = np.empty((2, len(dst_ids)), np.int32)
    parts[dst_indices] = edges["part"]
    order = np.argsort(parts, kind="stable")
    slots[order] = np.arange(len(order))
    bounds = np.searchsorted(parts[order], np.arange(num_blocks + 2))
    block = Block(
        block_id, ids, starts, slots[dst_indices], edges.get("weight"), bounds
    )
    return block, [
        (dst_block, ((block_id, part), dst_ids[order[bounds[part] : bounds[part + 1]]]))
        for part in np.flatnonzero(np.diff(bounds)).tolist()
        for dst_block in block.readers(part)
    ]


def _finalize_block(hubs: np.ndarray, partial_block: Block, letters: list) -> Block:
    ids = _sorted_unique(partial_block.ids, hubs, *(dst_ids for _, dst_ids in letters))
    starts = partial_block.starts[
        np.append(np.searchsorted(partial_block.ids, ids), len(partial_block.ids))
    ]
    recipients = {
        header: np.searchsorted(ids, dst_ids).astype(np.int32)
        for header, dst_ids in letters
    }
    is_owned = ~np.isin(ids, hubs) | (partial_block.number == 0)
    return replace(
        partial_block, ids=ids, starts=starts, recipients=recipients, own=is_owned
    )


def _build_block_state(block: Block, rows: Arrays, lane_col: str | None) -> Arrays:
    indices = np.searchsorted(block.ids, rows["id"])
    state = {}
    for name, values in (rows | {"reached": np.ones(len(indices), bool)}).items():
        if name not in ("id", lane_col):
            state[name] = np.zeros(len(block.ids), values.dtype)
            state[name][indices] = values
    return state


def _letters(block: Block, tag: Any, messages: MessageBatch) -> list:
    """Encode messages as one packet per part: a header, a bitmap of target slots and the values."""
    slot_mask = np.zeros(block.bounds[-1], bool)
    offsets = np.searchsorted(messages.to, block.bounds)
    slot_mask[messages.to] = True
    packets = []
    for part in np.flatnonzero(np.diff(offsets)).tolist():
        bitmap = np.packbits(slot_mask[block.bounds[part] : block.bounds[part + 1]])
        values = take_arrays(messages.values, slice(*offsets[part : part + 2]))
        packet = (tag, block.number, part), bitmap, values
        packets += [(dst_block, packet) for dst_block in block.readers(part)]
    return packets


def _merge_messages(
    block: Block, letters: Iterable, state: Arrays | None = None
) -> MessageBatch:
    """Decode packets into one batch, with empty arrays for the remaining ``state`` columns."""
    indices = [np.empty(0, np.intp)]
    received = {name: [state[name][:0]] for name in state or ()}
    for header, bitmap, values in letters:
        recipients = block.recipients[header[1:]]
        indices.append(
            recipients.compress(np.unpackbits(bitmap, count=len(recipients)).view(bool))
        )
        for name in values:
            received.setdefault(name, []).append(values[name])
    return MessageBatch(
        np.concatenate(indices),
        {name: np.concatenate(received[name]) for name in received},
    )


def _send_messages(
    block: Block, states: dict[Any, Arrays], send: SendFn
) -> _BlockOutput:
    packets = []
    for lane, state in states.items():
        packets += _letters(block, lane, send(block, state))
    return states, packets


def _run_superstep(
    receive: ReceiveFn,
    send: SendFn,
    block: Block,
    states: dict[Any, Arrays],
    letters: list,
) -> _BlockOutput:
    for lane, state in states.items():
        messages = _merge_messages(
            block, (packet for packet in letters if packet[0][0] == lane), state
        )
        state |= receive(block, state, messages)
        state["reached"][messages.to] = True
    return _send_messages(block, states, send)


def _send_vertex_states(
    names: Sequence[str], block: Block, states: dict[Any, Arrays], _: list
) -> _BlockOutput:
    """Send each block the state of the destination vertices that its slots refer to."""
    packets = []
    for lane, state in states.items():
        values = {"id": block.ids} | {name: state[name] for name in names}
        for (src_block, part), indices in block.recipients.items():
            if block.number in (src_block, part):
                packets.append(
                    (src_block, ((lane, part), take_arrays(values, indices)))
                )
    return states, packets


def _attach_dst_states(
    block: Block, states: dict[Any, Arrays], letters: list
) -> _BlockOutput:
    paired = {}
    for lane in states if len(block.slots) else ():
        parts = [values for header, values in letters if header[0] == lane]
        dst_state = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        paired[lane] = states[lane], dst_state
    return paired, []
