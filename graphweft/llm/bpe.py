"""Byte-pair encoding and decoding, with long texts parallelized by splitting and tree merging.

A long text is recursively bisected into short leaf chunks, without needing whitespace to split
on. The leaves are encoded in separate tasks and then merged bottom-up: a window around each
boundary is re-encoded and expanded until its tokens match the left chunk on one side and the right
chunk on the other. The resulting token ids are identical to encoding the whole text at once.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    length,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from graphweft.llm.runtime import (
    make_batch_udf,
    to_struct_array,
    stage_table,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)
from graphweft.llm.tokenizer import Codec, codec_for
from graphweft.plans.settings import get_shuffle_partitions

_INITIAL_WINDOW_CHARS = 256
# Exceeds the character length of the longest special token, so a split one cannot span the match.
_MIN_MATCHING_TOKENS = 32


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


class BytePairEncoder:
    """Encodes and decodes text using a tokenizer file, which only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path) -> None:
        self._spark = spark
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text("utf-8")
        )

    def encode(
        self, docs: DataFrame, *, and_decode: bool = False, leaf_chars: int = 32_768
    ) -> DataFrame:
        """Add ``token_ids`` for the full ``text``, without adding special tokens.

        ``ids_sha256`` is the checksum of the ids as little-endian 32-bit integers. ``and_decode``
        also adds the output of ``decode``, without needing a second Python worker per task.

        Null or empty text produces no ids. Texts of up to ``leaf_chars`` characters are encoded as
        a single leaf within their partition; only longer texts are shuffled.
        """
        schema = (
            "token_ids ARRAY<INT>, ids_sha256 STRING" + ", decoded STRING" * and_decode
        )
        encode_udf, merge_udf = (
            self._function(partial(_described, method, and_decode), schema)
            for method in (Codec.encode, _merge_leaves)
        )
        is_long = length(sanitize_text()) > leaf_chars
        row_id_column = temp_column_name(docs)
        short_docs = with_struct_fields(
            docs.where(~is_long), encode_udf(sanitize_text())
        )
        # Stage the table so the generated row ids stay stable across reads.
        long_docs = stage_table(
            docs.where(is_long).withColumn(row_id_column, monotonically_increasing_id())
        )
        split_udf = make_batch_udf(
            self._spark, partial(_split_into_leaves, leaf_chars), "ARRAY<STRING>"
        )
        merged = (
            long_docs.select(row_id_column, split_udf(sanitize_text()).alias("leaves"))
            .select(row_id_column, posexplode("leaves").alias("place", "text"))
            .repartition(get_shuffle_partitions(self._spark), row_id_column, "place")
            .withColumn("ids", self._function(Codec.encode, "ARRAY<INT>")("text"))
            .groupBy(row_id_column)
            .agg(
                sort_array(collect_list(struct("place", "text", "ids"))).alias("leaves")
            )
        )
        merged = with_struct_fields(merged, merge_udf("leaves")).drop("leaves")
        return short_docs.unionByName(
            long_docs.drop(*merged.columns[1:])
            .join(merged, row_id_column)
            .drop(row_id_column)
        )

    def decode(self, docs: DataFrame) -> DataFrame:
        """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

        A null or empty array decodes to an empty string; null and unknown ids are skipped.
        """
        ids = coalesce(col("token_ids").cast("ARRAY<INT>"), array())
        return docs.withColumn("decoded", self._function(Codec.decode, "STRING")(ids))

    def _function(
        self, method: Callable[[Codec, pa.Array], pa.Array], return_type: str
    ) -> Callable[[Column], Column]:
        definition = self._definition
        return make_batch_udf(
            self._spark,
            lambda values: method(codec_for(definition.value), values),
            return_type,
        )


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively bisect a text into chunks of at most ``leaf_chars`` characters where possible.

    A split never separates a character from its combining marks, which Unicode normalization may
    reorder over any distance.
    """
    if len(text) <= max(leaf_chars, 1):
        return [text]
    for middle in range(len(text) // 2, len(text)):
        if not unicodedata.combining(unicodedata.normalize("NFD", text[middle])[0]):
            return bisect_text(text[:middle], leaf_chars) + bisect_text(
                text[middle:], leaf_chars
            )
    return [text]


def merge_chunks(
    chunks: Sequence[EncodedChunk], encode: Callable[[str], np.ndarray]
) -> EncodedChunk:
    """Merge consecutive chunks pairwise, giving the same ids as encoding their concatenated text."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_chunks(chunks[:middle], encode)
    right = merge_chunks(chunks[middle:], encode)
    window_chars = _INITIAL_WINDOW_CHARS
    while (ids := _merge_at_boundary(left, right, window_chars, encode)) is None:
        window_chars *= 2
    return EncodedChunk(left.text + right.text, ids)


def _merge_at_boundary(
    left: EncodedChunk,
    right: EncodedChunk,
    window_chars: int,
    encode: Callable[[str], np.ndarray],
) -> np.ndarray | None:
    """Return the merged ids, or ``None`` if ``window_chars`` of context per side is not enough."""
    left_context = left.text[-window_chars:]
    right_context = right.text[:window_chars]
    window_ids = encode(left_context + right_context)
    left_splice = right_splice = (0, 0)
    if len(left.text) > window_chars:
        left_splice = _find_splice_point(left.ids, encode(left_context), window_ids)
    if len(right.text) > window_chars:
        right_splice = _find_splice_point(
            right.ids[::-1], encode(right_context)[::-1], window_ids[::-1]
        )
    if left_splice is None or right_splice is None:
        return None
    (keep_left, trim_start), (keep_right, trim_end) = left_splice, right_splice
    middle_ids = window_ids[trim_start : len(window_ids) - trim_end]
    return np.concatenate(
        [left.ids[:keep_left], middle_ids, right.ids[len(right.ids) - keep_right :]]
    )


def _find_splice_point(
    chunk_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the indices in ``chunk_ids`` and ``window_ids`` where a long enough match starts, if any.

    ``overlap_ids`` encodes the text that both cover. It ends where the chunk ends and starts where
    the window starts, which aligns the two without needing token offsets.
    """
    suffix_length = _common_prefix_length(chunk_ids[::-1], overlap_ids[::-1])
    start = len(overlap_ids) - suffix_length
    if _common_prefix_length(overlap_ids, window_ids) - start < _MIN_MATCHING_TOKENS:
        return None
    return len(chunk_ids) - suffix_length, start


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    return int(np.argmax(np.append(first[:size] != second[:size], True)))


def _described(
    encode: Callable[[Codec, pa.Array], pa.Array],
    and_decode: bool,
    codec: Codec,
    texts: pa.Array,
) -> pa.Array:
    id_lists = encode(codec, texts)
    digests = [
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
        for ids in id_lists
    ]
    decoded = {"decoded": codec.decode(id_lists)} if and_decode else {}
    return to_struct_array(token_ids=id_lists, ids_sha256=digests, **decoded)


def _split_into_leaves(leaf_chars: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [bisect_text(text, leaf_chars) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _merge_leaves(codec: Codec, texts: pa.Array) -> pa.Array:
    def merge_document(leaves: pa.ListScalar) -> np.ndarray:
        chunks = [
            EncodedChunk(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
            for leaf in leaves
        ]
        return merge_chunks(chunks, codec.encode_one).ids

    return pa.array([merge_document(leaves) for leaves in texts], pa.list_(pa.int32()))
