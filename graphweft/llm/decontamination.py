"""Detection of exact and near-duplicate copies of benchmark items in documents.

For each distinct item length, a window of that length slides over the document. Its SimHash is
matched against the item fingerprints within a Hamming radius, and each candidate is verified by the
exact similarity of the two weighted shingle multisets. Shingles are weighted by inverse document
frequency, so boilerplate instructions shared by all items of a task do not cause a match.

An edit can move a fingerprint outside any radius. When an item has no exact match, all other
windows that contain enough of its weight are therefore verified too, so none is missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from graphweft.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    find,
    offsets_to_segment_ids,
    concat_ranges,
    run_sums,
)
from graphweft.llm.runtime import make_batch_udf, stage_table, sanitize_text
from graphweft.llm.simhash import HammingIndex, compute_fingerprints, cumulative_votes
from graphweft.llm.words import TokenizedTexts

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "distance": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_LEAKS_DDL = f"ARRAY<{from_arrow_type(_LEAK_TYPE).simpleString()}>"

# Weights are scaled and rounded to integers so that their sums are exact.
_WEIGHT_UNIT = 8
_WINDOWS_PER_BATCH = 16_384


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a window against a benchmark item.

    They match if the weight of their shared ``width``-word shingles is at least ``similarity``
    times the larger total weight. Fingerprints within ``radius`` bits, looked up in ``blocks``
    tables, are checked first; these two settings do not affect the results.
    """

    width: int = 5
    similarity: float = 0.8
    radius: int = 15
    blocks: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    bytes_per_pass: int = 8 << 20,
) -> DataFrame:
    """Add ``leaks``, a sorted array of ``benchmark`` items (``item_id``, ``text``) found in ``text``.

    Each leak is ``(item_id, similarity, distance, first_word, n_words)`` for the item's best window,
    with ties going to the earliest. Words are split on whitespace, lowercased and reduced to their
    letters and digits. Texts are searched in full, and null or empty text has no leaks. Items
    shorter than one shingle are too short to indicate a leak and never match. Items are
    deduplicated. A text shorter than an item is compared with it as a single window.

    The benchmark is broadcast, so documents are not shuffled. A benchmark over ``bytes_per_pass``
    is split into shards of about that size, and the documents are scanned once per shard. This does
    not affect the results, because every shard uses shingle weights from the full benchmark.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    items = items.distinct()
    num_items, total_bytes = items.agg(
        count("*"), F.sum(octet_length("text") + 8)
    ).first()
    num_passes = math.ceil((total_bytes or 1) / bytes_per_pass)
    shingle_weights = _ShingleWeights.of(items, num_items, config.width)
    docs = docs.withColumn("leaks", array().cast(_LEAKS_DDL))
    for pass_index in range(num_passes):
        shard = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_index
        )
        index = _BenchmarkIndex(shard.toArrow(), shingle_weights, config)
        leaks = sort_array(concat("leaks", _leaks_column(docs.sparkSession, index)))
        docs = (stage_table(docs) if pass_index else docs).withColumn("leaks", leaks)
    return docs


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_leaks`` reports no leaks."""
    docs_with_leaks = find_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, config
    )
    return docs_with_leaks.where(size("leaks") == 0).select("row.*")


def _leaks_column(spark: SparkSession, index: _BenchmarkIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    return make_batch_udf(
        spark, lambda texts: broadcast_index.value.search(texts), _LEAKS_DDL
    )(sanitize_text())


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts)
    lowercased = pc.utf8_lower(words.spellings)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
    )
    return words.respelled(
        pc.replace_with_mask(lowercased, has_non_alnum, stripped)
    ).shingles(width)


@dataclass(frozen=True)
class _ShingleWeights:
    """The sorted shingles that occur in multiple items of the full benchmark, and their IDF weights.

    The last weight is the default, used for shingles that occur in one item or in none.
    """

    common: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, num_items: int, width: int) -> _ShingleWeights:
        def extract_shingles(texts: pa.Array) -> pa.Array:
            shingles, bounds = _shingles(texts, width)
            return to_list_array(shingles.view(np.int64), bounds)

        shingles_column = make_batch_udf(
            items.sparkSession, extract_shingles, "ARRAY<LONG>"
        )(col("text"))
        item_shingles = items.select(shingles_column.alias("bag")).selectExpr(
            "explode(array_distinct(bag)) AS shingle"
        )
        item_counts = (
            item_shingles.groupBy("shingle").count().where("count > 1").toArrow()
        )
        common = item_counts["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(common)
        idf = np.log2(
            1 + num_items / np.append(item_counts["count"].to_numpy()[order], 1)
        )
        return cls(common[order], np.rint(_WEIGHT_UNIT * idf).astype(np.int32))

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        return self.weights[find(self.common, shingles)]


class _BenchmarkIndex:
    """Search index over the items' weighted shingles, with one Hamming index per item length."""

    def __init__(
        self, items: pa.Table, shingle_weights: _ShingleWeights, config: MatchConfig
    ) -> None:
        self.matching = config
        self._weigh = shingle_weights
        self.ids = items["item_id"].to_pylist()
        self.shingles, self.bounds = _shingles(
            items["text"].combine_chunks(), config.width
        )
        shingles_by_item = np.split(self.shingles, self.bounds[1:-1])
        self.known = np.unique(self.shingles)
        self.known_weights = np.append(shingle_weights(self.known), np.int32(0))

        lengths = np.diff(self.bounds)
        self.by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            bits = [self._bits(shingles_by_item[item]) for item in item_indices]
            index = HammingIndex(
                compute_fingerprints(np.array(bits)), config.radius, config.blocks
            )
            self.by_length[length] = item_indices, index

        # Prefix filtering: a matching window can miss only a limited share of an item's weight, so
        # it must contain one of the item's highest-weighted shingles (its probes).
        weights = self._weigh(self.shingles)
        shingle_to_item = offsets_to_segment_ids(self.bounds)
        self.totals = run_sums(weights, self.bounds)
        order = np.lexsort((-weights, shingle_to_item))
        prefix_sums = sizes_to_offsets(weights[order])
        remaining_weight = (
            prefix_sums[self.bounds[shingle_to_item + 1]] - prefix_sums[:-1]
        )
        probes = order[
            remaining_weight / self.totals[shingle_to_item] >= config.similarity
        ]
        probes = probes[np.argsort(self.shingles[probes])]
        self.probes = self.shingles[probes]
        self.probed = shingle_to_item[probes]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks found in each text of a batch."""
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        shingles, bounds = _shingles(texts, self.matching.width)

        def has_exact_match(doc: int, item: int) -> bool:
            return item in best_matches[doc] and best_matches[doc][item][1] == 1

        def verify_candidate(doc: int, item: int, start: int, length: int) -> None:
            window = shingles[start : start + length]
            first_word = start - bounds[doc]
            similarity = self._similarity(window, item)
            current_best = best_matches[doc].get(item)
            is_better = not current_best or (similarity, -first_word) > (
                current_best[1],
                -current_best[3],
            )
            if similarity >= self.matching.similarity and is_better:
                span = first_word, length + self.matching.width - 1
                distance = np.count_nonzero(
                    self._bits(window) != self._bits(self._bag(item))
                )
                best_matches[doc][item] = (self.ids[item], similarity, distance, *span)

        if self.by_length:
            known_indices = find(self.known, shingles)
            overlap_weights = run_sums(self.known_weights[known_indices], bounds)
            min_item_weight = self.totals[self.totals > 0].min()
            candidate_docs = np.flatnonzero(
                overlap_weights / min_item_weight >= self.matching.similarity
            )
            for doc, item, start, length in self._close(
                shingles, bounds, known_indices, candidate_docs
            ):
                if not has_exact_match(doc, item):
                    verify_candidate(doc, item, start, length)
            for doc in candidate_docs:
                for item, low, high in self._stretches(
                    shingles, bounds[doc], bounds[doc + 1]
                ):
                    if not has_exact_match(doc, item):
                        for start, length in self._heavy(shingles[low:high], item):
                            verify_candidate(doc, item, low + start, length)
        return pa.array(
            [list(leaks.values()) for leaks in best_matches], pa.list_(_LEAK_TYPE)
        )

    def _close(
        self,
        shingles: np.ndarray,
        bounds: np.ndarray,
        known_indices: np.ndarray,
        candidate_docs: np.ndarray,
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``(doc, item, start, length)`` for windows within the Hamming radius of an item.

        Windows with too little of their weight in benchmark shingles are not fingerprinted,
        since they would fail verification.
        """
        positions = concat_ranges(
            bounds[candidate_docs], np.diff(bounds)[candidate_docs]
        )
        shingle_to_doc = offsets_to_segment_ids(bounds)
        for offset in range(0, len(positions), _WINDOWS_PER_BATCH):
            batch = positions[
                offset : offset + _WINDOWS_PER_BATCH + max(self.by_length) - 1
            ]
            weights = self._weigh(shingles[batch])
            doc_indices = shingle_to_doc[batch]
            votes = cumulative_votes(shingles[batch], weights)
            margin = weights * ((known_indices[batch] >= 0) - self.matching.similarity)
            margin = np.concatenate([[0], np.cumsum(margin)])
            for length, (item_indices, index) in self.by_length.items():
                is_candidate = margin[length:] - margin[:-length] > -1
                starts = np.flatnonzero(is_candidate[:_WINDOWS_PER_BATCH])
                starts = starts[doc_indices[starts] == doc_indices[starts + length - 1]]
                fingerprints = compute_fingerprints(
                    votes[starts + length] - votes[starts]
                )
                for window_index, match_index, _ in zip(
                    *index.within_radius(fingerprints)
                ):
                    start = starts[window_index]
                    yield doc_indices[start], item_indices[match_index], batch[
                        start
                    ], length

    def _stretches(
        self, shingles: np.ndarray, low: int, high: int
    ) -> Iterator[tuple[int, ...]]:
        """Return ``(item, low, high)`` for the text spans whose windows contain a probe of the item."""
        probe_starts = np.searchsorted(self.probes, shingles[low:high])
        probe_counts = (
            np.searchsorted(self.probes, shingles[low:high], side="right")
            - probe_starts
        )
        items = self.probed[concat_ranges(probe_starts, probe_counts)]
        hits = np.repeat(np.arange(low, high), probe_counts)
        order = np.argsort(items, kind="stable")
        items, hits = items[order], hits[order]
        lengths = self.bounds[items + 1] - self.bounds[items]
        is_span_start = (np.diff(items, prepend=-1) > 0) | (
            np.diff(hits, prepend=0) > lengths
        )
        is_span_end = np.roll(is_span_start, -1)
        span_starts = (hits - lengths + 1)[is_span_start]
        span_ends = (hits + lengths)[is_span_end]
        return zip(
            items[is_span_start],
            np.maximum(span_starts, low),
            np.minimum(span_ends, high),
        )

    def _heavy(self, span: np.ndarray, item: int) -> Iterator[tuple[int, int]]:
        """Return ``(start, length)`` for windows with enough weighted overlap with the item.

        A span is shorter than the item only if it is an entire text, and is then a single window.
        """
        item_shingles = self._bag(item)
        weights = self._weigh(span)
        length = min(len(item_shingles), len(span))
        prefix_sums = sizes_to_offsets(
            weights * np.isin(span, item_shingles)
        ), sizes_to_offsets(weights)
        overlap_weights, window_weights = (
            sums[length:] - sums[:-length] for sums in prefix_sums
        )
        meets_threshold = (
            overlap_weights / np.maximum(window_weights, self.totals[item])
            >= self.matching.similarity
        )
        return ((start, length) for start in np.flatnonzero(meets_threshold))

    def _bag(self, item: int) -> np.ndarray:
        return self.shingles[self.bounds[item] : self.bounds[item + 1]]

    def _bits(self, shingles: np.ndarray) -> np.ndarray:
        return cumulative_votes(shingles, self._weigh(shingles))[-1] > 0

    def _similarity(self, window: np.ndarray, item: int) -> float:
        item_shingles = self._bag(item)
        intersection = Counter(window.tolist()) & Counter(item_shingles.tolist())
        overlap_weight = self._weigh(
            np.fromiter(intersection.elements(), np.uint64)
        ).sum()
        return float(
            overlap_weight
            / max(self._weigh(window).sum(), self._weigh(item_shingles).sum())
        )
