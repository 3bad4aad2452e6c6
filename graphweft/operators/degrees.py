"""Degrees and their distribution. Each count is aggregated map-side before its single shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from graphweft.operators.edges import ties
from graphweft.plans.frames import union_by_name

_QUANTILE_ACCURACY = 10_000
_IDS_PER_TALLY = 4_000_000
_RANGE_BITS = 16


def degree_table(edges: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return ``(id, in_degree, out_degree)`` for every endpoint and every id in ``ids``.

    Parallel edges are counted separately, and a self-loop counts once in each direction.
    """
    endpoints = edges.selectExpr("stack(2, src, false, dst, true) AS (id, incoming)")
    if ids is not None:
        endpoints = union_by_name([endpoints, ids])
    return endpoints.groupBy("id").agg(
        expr("count_if(incoming) AS in_degree"),
        expr("count_if(NOT incoming) AS out_degree"),
    )


def dense_degree_table(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Compute ``degree_table``, optimized for dense ids and edges clustered by source.

    The result is correct for any graph, but much faster for that layout. Widely scattered
    destinations rarely repeat within a task, so they are shuffled as arrays per id range instead
    of as rows.
    """
    out_degrees = edges.groupBy(col("src").alias("id")).agg(
        count("*").alias("out_degree")
    )
    in_degrees = _count_id_occurrences(edges.select("dst")).toDF("id", "in_degree")
    sums = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("in_degree", "out_degree")
    )
    return union_by_name([in_degrees, out_degrees, ids]).groupBy("id").agg(*sums)


def unpivot_degrees(degrees: DataFrame) -> DataFrame:
    """Unpivot to ``(id, direction, degree)`` with directions ``in``, ``out`` and ``total``."""
    return degrees.selectExpr(
        "id",
        "stack(3, 'in', in_degree, 'out', out_degree, 'total', in_degree + out_degree) "
        "AS (direction, degree)",
    )


def get_max_degrees(degrees: DataFrame) -> DataFrame:
    """Return ``(direction, id, degree)`` of the highest-degree vertex; the smallest id on ties."""
    top_vertex = F.min(struct((-col("degree")).alias("order"), "id", "degree")).alias(
        "best"
    )
    max_degrees = (
        unpivot_degrees(degrees)
        .where("degree > 0")
        .groupBy("direction")
        .agg(top_vertex)
    )
    return max_degrees.select("direction", "best.id", "best.degree")


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """Count ``vertices`` per direction and degree, plus the fraction with at least that degree.

    The windows process one row per distinct degree, at most about 2 * sqrt(m) for m edges.
    """
    vertex_count = count("*").alias("vertices")
    counts = unpivot_degrees(degrees).groupBy("direction", "degree").agg(vertex_count)
    window = Window.partitionBy("direction")
    cumulative_count = F.sum("vertices").over(window.orderBy(desc("degree")))
    return counts.withColumn(
        "share_at_least", cumulative_count / F.sum("vertices").over(window)
    )


def degree_quantiles(degrees: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Return ``(direction, permille, degree)`` with a relative rank error of at most 1/10,000."""
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = percentile_approx("degree", probabilities, _QUANTILE_ACCURACY).alias(
        "degree"
    )
    summary = unpivot_degrees(degrees).groupBy("direction").agg(quantiles)
    labeled = summary.withColumn("permille", lit(list(permilles)))
    return labeled.select("direction", inline(arrays_zip("permille", "degree")))


def count_relations(edges: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Count each id's distinct ``followers``, ``followees`` and ``mutuals`` (those in both)."""
    endpoints = ties(edges).selectExpr(
        "stack(2, a, ba, ab, b, ab, ba) AS (id, followed, follows)"
    )
    if ids is not None:
        endpoints = union_by_name([endpoints, ids])
    return endpoints.groupBy("id").agg(
        expr("count_if(followed) AS followers"),
        expr("count_if(follows) AS followees"),
        expr("count_if(followed AND follows) AS mutuals"),
    )


def _count_id_occurrences(ids: DataFrame) -> DataFrame:
    """Count the occurrences of each id in a single-column DataFrame."""

    def count_chunks(chunks: list[np.ndarray]) -> pa.RecordBatch:
        unique_ids, counts = np.unique(np.concatenate(chunks), return_counts=True)
        ranges = unique_ids >> _RANGE_BITS
        boundaries = np.flatnonzero(np.diff(ranges)) + 1
        columns = {
            "offsets": unique_ids.astype(np.uint16),
            "counts": counts.astype(np.int32),
        }
        packed = {
            key: [run.tobytes() for run in np.split(columns[key], boundaries)]
            for key in columns
        }
        return pa.record_batch({"range": ranges[np.append(0, boundaries)], **packed})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, num_buffered = [], 0
        for batch in batches:
            chunks.append(batch[0].to_numpy())
            if (num_buffered := num_buffered + len(batch)) >= _IDS_PER_TALLY:
                yield count_chunks(chunks)
                chunks, num_buffered = [], 0
        if num_buffered:
            yield count_chunks(chunks)

    def merge_counts(key: tuple, table: pa.Table) -> pa.Table:
        totals = np.zeros(1 << _RANGE_BITS, np.int64)
        for offsets, counts in zip(table["offsets"], table["counts"], strict=True):
            indices = np.frombuffer(offsets.as_py(), np.uint16)
            totals[indices] += np.frombuffer(counts.as_py(), np.int32)
        nonzero = np.flatnonzero(totals)
        return pa.table(
            {"id": (key[0].as_py() << _RANGE_BITS) + nonzero, "count": totals[nonzero]}
        )

    partial_counts = ids.mapInArrow(
        count_partition, "range BIGINT, offsets BINARY, counts BINARY"
    )
    return partial_counts.groupBy("range").applyInArrow(
        merge_counts, "id BIGINT, count BIGINT"
    )
