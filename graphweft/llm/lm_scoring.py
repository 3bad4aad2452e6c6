"""Language model scoring with a word-level probabilistic suffix tree trained on the full corpus.

Each pass counts n-grams of one length, pruning candidates whose prefix or suffix is known to be
infrequent. The counts, the divergence test and the tree stay in DataFrames, so they scale with the
corpus. The most frequent n-grams are also broadcast; the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    ln,
    monotonically_increasing_id,
    struct,
)

from graphweft.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    argsort_hashes,
    run_sums,
)
from graphweft.llm.key_filter import BlockedBloomFilter
from graphweft.llm.runtime import (
    make_batch_udf,
    to_struct_array,
    ship_library,
    iter_slices,
    stage_table,
    sanitize_text,
)
from graphweft.llm.suffix_tree import SuffixTree, TokenBatch, gram_keys
from graphweft.plans.settings import get_shuffle_partitions
from graphweft.plans.skew import HotKeys, salted_lookup_join

_SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_DISCOUNT = 0.75
_TOKENS_PER_BUCKET = 500_000
_BUCKETS_PER_PARTITION = 4
_PACKED = {"context": np.int64, "suffix": np.int64, "count": np.int32}
_HASHED_GRAMS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: the broadcast subtree, the full n-gram table and training token counts.

    ``grams`` has a ``(gram, count, is_token, lift, backoff)`` row for every training token,
    retained context and frequent successor of a retained context.
    """

    tree: SuffixTree
    grams: DataFrame
    total: int
    distinct: int

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score the full ``text`` of each row and return the scores with the ``keep`` columns.

        Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is
        appended. ``n_tokens`` is the token count, ``n_known`` the number of those seen in training
        and ``train_tokens`` the total number of training tokens. ``score`` is the text's log10
        probability under the tree, and ``base_score`` its log10 probability under the root, a
        unigram model with add-one smoothing.

        Null or empty text is scored as just the end token. IDs may be null or duplicated. A score
        column replaces any ``keep`` column of the same name.
        """
        spark = docs.sparkSession
        smoothed_total = self.total + self.distinct + 1
        broadcast_tree = spark.sparkContext.broadcast(self.tree)
        score_udf = make_batch_udf(
            spark,
            lambda texts: _score_with_broadcast_tree(broadcast_tree.value, texts),
            "n_tokens LONG, n_frequent LONG, frequent_sum DOUBLE, gain DOUBLE, rare ARRAY<LONG>",
        )
        passthrough = struct(
            *(name for name in keep if name not in _SCORES), lit(True).alias("score")
        )
        # Materialize so the generated row IDs are stable across every task that reads them.
        partial_scores = stage_table(
            docs.select(
                passthrough.alias("kept"), score_udf(sanitize_text()).alias("read")
            )
            .select("kept", "read.*")
            .withColumn("row", monotonically_increasing_id())
        )
        # A shuffle hash join avoids sorting the much larger probe side, but it cannot spill.
        fits_in_memory = (
            self.grams.count() <= _HASHED_GRAMS_PER_TASK * get_shuffle_partitions(spark)
        )
        grams = self.grams.hint("shuffle_hash") if fits_in_memory else self.grams
        rare_scores = (
            salted_lookup_join(
                partial_scores.select("row", explode("rare").alias("gram")),
                grams,
                "gram",
            )
            .groupBy("row")
            .agg(
                expr("count_if(is_token) AS known"),
                expr("sum(log10(count + 1)) FILTER (WHERE is_token) AS rare_sum"),
                expr("sum(lift + backoff) AS rare_gain"),
            )
        )
        scored = partial_scores.drop("rare").join(rare_scores, "row", "left")
        scored = scored.fillna(0, ["known", "rare_sum", "rare_gain"])
        base_score = expr("frequent_sum + rare_sum") - col("n_tokens") * math.log10(
            smoothed_total
        )
        return scored.select(
            *(col("kept")[name].alias(name) for name in keep if name not in _SCORES),
            "n_tokens",
            expr("n_frequent + known AS n_known"),
            lit(self.total).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + expr("gain + rare_gain")).alias("score"),
        )


def fit_suffix_tree(
    docs: DataFrame,
    *,
    depth: int = 3,
    min_count: int = 5,
    strictness: float = 1.0,
    broadcast_grams: int = 500_000,
) -> SuffixTreeModel:
    """Fit a probabilistic suffix tree on the full ``text`` of every row in ``docs``.

    Rows are not deduplicated, and the input may be empty. Contexts have up to ``depth`` tokens. An
    n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    ``strictness`` scales the penalty that a context must exceed to be retained. At most
    ``broadcast_grams`` n-grams are broadcast; this limit does not affect the results.

    At the root, a token with count ``c`` has probability ``(c + 1) / (total + distinct + 1)``.
    Each context discounts the counts of its frequent successors and backs off to its suffix for
    the remaining mass, so every distribution sums to one and no token has zero probability.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    vocabulary = stage_table(_count_tokens(texts))
    total, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    count = col("count")
    prev_layer = vocabulary.where(count >= min_count).withColumns(
        {
            "suffix": lit(None).cast("long"),
            "share": count / max(total, 1),
            "chance": (count + 1) / (total + vocab_size + 1),
        }
    )
    layers = []
    while (
        len(layers) < depth
        and (frequent_filter := BlockedBloomFilter.of(prev_layer, "gram")).cells.any()
    ):
        counts = stage_table(
            _count_grams(texts, frequent_filter, len(layers) + 2, min_count, total)
        )
        hot_keys = HotKeys.of(counts, "context", "suffix")
        prev_layer = stage_table(_build_layer(counts, prev_layer, hot_keys))
        layers.append((prev_layer, hot_keys))
    bic_penalty = strictness * math.log(max(total, 1)) / 2
    tree_table = _build_tree_table(
        vocabulary.where(count >= min_count), layers, bic_penalty
    )
    # Most tokens are too rare to also be a context, so they can skip the merge aggregation.
    grams = stage_table(
        tree_table.union(_as_leaf_nodes(vocabulary.where(count < min_count)))
    )
    tree = _collect_top_grams(grams, len(layers), broadcast_grams)
    return SuffixTreeModel(tree, grams, total, vocab_size)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBatch]:
    return (
        TokenBatch.of(chunk)
        for batch in batches
        for chunk in iter_slices(batch["text"])
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return a ``(gram, count)`` row for each distinct token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            counts = np.bincount(
                tokens.codes[tokens.counted], minlength=len(tokens.hashes)
            )
            yield pa.record_batch(
                {"gram": tokens.hashes[counts > 0], "count": counts[counts > 0]}
            )

    partial_counts = texts.mapInArrow(count_partition, "gram LONG, count LONG")
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _count_grams(
    texts: DataFrame,
    frequent_filter: BlockedBloomFilter,
    length: int,
    min_count: int,
    total: int,
) -> DataFrame:
    """Return ``(context, suffix, count, gram)`` for each frequent n-gram of ``length`` tokens.

    Most candidates occur only once, so shuffling one row each would cost far more than counting
    them. Instead they are bucketed by key, and each slice of texts emits one packed row per bucket.
    The number of buckets scales with the ``total`` token count, which keeps bucket size bounded.
    """
    spark = texts.sparkSession
    broadcast_filter = spark.sparkContext.broadcast(frequent_filter)
    num_buckets = max(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
        total // _TOKENS_PER_BUCKET,
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            *_, (keys, in_bounds) = tokens.grams(length - 1)
            maybe_frequent = in_bounds & broadcast_filter.value.may_hold(keys)
            ends = np.flatnonzero(
                np.roll(maybe_frequent, 1) & maybe_frequent & tokens.counted
            )
            if len(ends):
                yield _pack_counts(
                    _aggregate_counts(keys[ends - 1], keys[ends], np.ones_like(ends)),
                    num_buckets,
                )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        columns = (b"".join(bucket[name].to_pylist()) for name in _PACKED)
        gram_counts = _aggregate_counts(*map(np.frombuffer, columns, _PACKED.values()))
        return pa.table(gram_counts).filter(gram_counts["count"] >= min_count)

    packed_counts = texts.mapInArrow(
        generate_candidates, "bucket LONG, context BINARY, suffix BINARY, count BINARY"
    )
    output_schema = "context LONG, suffix LONG, count LONG, gram LONG"
    return packed_counts.groupBy("bucket").applyInArrow(aggregate_bucket, output_schema)


def _aggregate_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum ``counts`` per distinct n-gram and return the result sorted by key."""
    keys = gram_keys(contexts, suffixes)
    order = argsort_hashes(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    first_indices = order[starts]
    return {
        "context": contexts[first_indices],
        "suffix": suffixes[first_indices],
        "count": np.add.reduceat(counts[order], starts, dtype=np.int64),
        "gram": keys[starts],
    }


def _pack_counts(tally: dict[str, np.ndarray], num_buckets: int) -> pa.RecordBatch:
    """Serialize n-gram counts into one binary row per bucket, using equal-width key ranges."""
    bucket_ids = (((tally["gram"] >> 33) + (1 << 30)) * num_buckets) >> 31
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    columns = {"bucket": bucket_ids[starts]}
    for name, dtype in _PACKED.items():
        offsets = np.append(starts, len(bucket_ids)) * dtype().itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(tally[name].astype(dtype, copy=False)),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        columns[name] = packed.cast(pa.binary())
    return pa.record_batch(columns)


def _build_layer(counts: DataFrame, prev_layer: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the conditional probabilities of each n-gram and of its suffix.

    ``share`` is the maximum-likelihood estimate and ``chance`` the smoothed one. ``expected`` and
    ``inherited`` are the corresponding values for the suffix.
    """
    contexts = prev_layer.selectExpr(
        "gram AS context", "count AS visits", "suffix AS parent"
    )
    suffixes = prev_layer.selectExpr(
        "gram AS suffix", "share AS expected", "chance AS inherited"
    )
    return hot.join_each(counts, {"context": contexts, "suffix": suffixes}).withColumns(
        {
            "share": expr("count / visits"),
            "chance": expr(f"(count - {_DISCOUNT}D) / visits"),
        }
    )


def _score_contexts(layer: DataFrame, bic_penalty: float) -> DataFrame:
    """Compute the ``backoff`` weight and divergence test result for each context in a layer.

    A context passes if its count times the Kullback-Leibler divergence from its suffix exceeds the
    Bayesian information criterion (BIC) penalty, ``bic_penalty`` per frequent successor.
    Infrequent successors are pooled into a single outcome.
    """
    residual, expected_residual = (
        greatest(1 - F.sum(name), lit(math.ulp(1))) for name in ("share", "expected")
    )
    divergence = expr("sum(share * ln(share / expected))") + residual * ln(
        residual / expected_residual
    )
    return layer.groupBy("context", "visits", "parent").agg(
        (col("visits") * divergence > F.count("*") * bic_penalty).alias("passed"),
        expr("log10((1 - sum(chance)) / (1 - sum(inherited))) AS backoff"),
    )


def _as_leaf_nodes(tokens: DataFrame) -> DataFrame:
    return tokens.selectExpr("*", "true AS is_token", "0D AS lift", "0D AS backoff")


def _build_tree_table(
    vocabulary: DataFrame, layers: list[tuple[DataFrame, HotKeys]], bic_penalty: float
) -> DataFrame:
    """Build the tree table from the contexts that pass the divergence test and their ancestors."""
    node_dfs = [_as_leaf_nodes(vocabulary)]
    parents = vocabulary.selectExpr("gram AS context", "true AS leads").limit(0)
    for layer, hot_keys in reversed(layers):
        contexts = _score_contexts(layer, bic_penalty).join(parents, "context", "left")
        retained = stage_table(contexts.where("passed OR leads"))
        parents = retained.selectExpr("parent AS context", "true AS leads").distinct()
        successors = hot_keys.join(
            layer, retained.select("context", "backoff"), "context"
        )
        node_dfs += [
            retained.selectExpr("context", "visits", "false", "0D", "backoff"),
            successors.selectExpr(
                "gram", "count", "false", "log10(chance/inherited) - backoff", "0D"
            ),
        ]
    grouped = reduce(DataFrame.union, node_dfs).groupBy("gram")
    return grouped.agg(
        *(F.max(name).alias(name) for name in ("count", "is_token")),
        *(F.sum(name).alias(name) for name in ("lift", "backoff")),
    )


def _collect_top_grams(grams: DataFrame, depth: int, max_grams: int) -> SuffixTree:
    """Collect up to ``max_grams`` of the most frequent n-grams into a ``SuffixTree``."""
    # Safe to collect: n tokens produce only O(sqrt(n)) distinct counts.
    histogram = grams.groupBy("count").agg(F.count("*").alias("size")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["size"].to_numpy()) > max_grams
    ]
    top_grams = (
        grams.where(col("count") > int(excluded_counts.max(initial=0)))
        .toArrow()
        .sort_by("gram")
    )
    columns = (
        top_grams[name].to_numpy() for name in ("gram", "count", "lift", "backoff")
    )
    return SuffixTree(
        depth, *columns, BlockedBloomFilter.of(grams.where("NOT is_token"), "gram")
    )


def _score_with_broadcast_tree(tree: SuffixTree, texts: pa.Array) -> pa.Array:
    """Return each text's partial scores from the broadcast tree and the keys left to look up."""
    tokens = TokenBatch.of(texts)
    rare_keys, gains = tree.gains(tokens)
    counts = np.append(tree.counts, 0)[tree.index.find(tokens.hashes)][tokens.codes]
    counts *= tokens.counted
    return to_struct_array(
        n_tokens=np.diff(tokens.bounds) - 1,
        n_frequent=run_sums(counts > 0, tokens.bounds),
        frequent_sum=np.add.reduceat(np.log10(counts + 1), tokens.bounds[:-1]),
        gain=np.add.reduceat(gains, tokens.bounds[:-1]),
        rare=to_list_array(
            rare_keys.compressed(),
            sizes_to_offsets(rare_keys.count(axis=1))[tokens.bounds],
        ),
    )
