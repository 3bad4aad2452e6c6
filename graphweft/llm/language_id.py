"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lowercased, and all other characters except combining marks are treated as spaces.
Training aggregates n-gram counts over all labelled texts; scoring multiplies a batch's sparse
n-gram matrix by the broadcast matrix of log-probabilities. No text is shuffled.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from graphweft.llm.arrays import sizes_to_offsets, to_numpy_mask
from graphweft.llm.runtime import (
    make_batch_udf,
    to_struct_array,
    ship_library,
    iter_slices,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"

# Caps the size of the matrix that is collected and broadcast: 256 languages at the default width.
MAX_MODEL_CELLS = 1 << 24

_CHARS_PER_CHUNK = 1 << 16
_SMOOTHING = 0.1
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` feature columns."""

    longest: int = 3
    bits: int = 16

    @property
    def width(self) -> int:
        """The number of feature columns. Column 0 collects uninformative n-grams and is ignored."""
        return 1 << self.bits

    def sparse_parts(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield sparse matrices ``(rows, row offsets, columns)`` that sum to the n-gram counts."""
        padded = [f" {text} " for text in texts.to_pylist()]
        offsets = sizes_to_offsets([len(text) for text in padded])
        concatenated = "".join(padded) + " " * self.longest
        for start in range(0, offsets[-1], _CHARS_PER_CHUNK):
            size = min(_CHARS_PER_CHUNK, offsets[-1] - start)
            chunk = concatenated[start : start + size + self.longest].encode(
                "utf-32-le"
            )
            code_points = _build_lowercase_table().take(np.frombuffer(chunk, np.uint32))
            start_row = np.searchsorted(offsets, start, side="right") - 1
            end_row = np.searchsorted(offsets, start + size)
            row_offsets = offsets[start_row : end_row + 1] - start
            hashes = np.zeros(size, np.uint32)
            for shift in range(self.longest):
                hashes = (
                    (hashes ^ (hashes >> 15)) + code_points[shift : shift + size]
                ) * _HASH_MULTIPLIER
                columns = ((hashes * (2 * shift + 1)) >> (32 - self.bits)).astype(
                    np.intp
                )
                cross_boundary = (
                    row_offsets[1:, None] - np.arange(1, shift + 1)
                ).ravel()
                columns[
                    cross_boundary[(cross_boundary >= 0) & (cross_boundary < size)]
                ] = 0
                yield slice(start_row, end_row), np.maximum(
                    row_offsets[:-1], 0
                ), columns


@dataclass(frozen=True)
class LanguageModel:
    """A log-prior and a row of n-gram log-probabilities per language, in alphabetical order."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, based on the full ``text``.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model
        has no languages. Ties are broken alphabetically.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred STRING, score DOUBLE"
        predict_udf = make_batch_udf(
            docs.sparkSession, lambda texts: model_bc.value.predict(texts), schema
        )
        return with_struct_fields(docs, predict_udf(sanitize_text()))

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text in a batch."""
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for rows, row_offsets, columns in self.hasher.sparse_parts(texts):
            for totals, weights in zip(log_joint, self.log_probabilities):
                totals[rows] += np.add.reduceat(
                    weights.take(columns), row_offsets, dtype=float
                )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        top_languages = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        has_letter = to_numpy_mask(pc.match_substring_regex(texts, r"\p{L}"))
        predictions = pa.array(
            np.where(has_letter, top_languages, UNDETERMINED), pa.string()
        )
        return to_struct_array(lang_pred=predictions, score=posterior * has_letter)


def fit_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher()
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    Null and empty texts contribute only to their language's prior. Raises ``ValueError`` before
    counting n-grams if the model would exceed ``MAX_MODEL_CELLS``; a hasher with fewer bits allows
    more languages.
    """
    labelled = docs.select("lang", sanitize_text().alias("text")).where(
        col("lang").isNotNull()
    )
    max_languages = MAX_MODEL_CELLS // hasher.width
    docs_per_lang = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a hasher of under {hasher.bits} bits"
        )
    languages = list(docs_per_lang)
    ship_library(docs.sparkSession)
    cells = (
        labelled.mapInArrow(
            partial(_count, hasher, languages), "row INT, column INT, n LONG"
        )
        .groupBy("row", "column")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), hasher.width), _SMOOTHING)
    counts[cells["row"].to_numpy(), cells["column"].to_numpy()] += cells["n"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    # Ignore n-grams unseen in training, which would only favour the language with the least text.
    log_probabilities[:, (counts == _SMOOTHING).all(axis=0)] = 0
    n_docs = np.array(list(docs_per_lang.values()), float)
    return LanguageModel(
        hasher, languages, np.log(n_docs / n_docs.sum()), log_probabilities
    )


def _count(
    hasher: NgramHasher, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero cells of the n-gram count matrix for one partition."""
    totals = defaultdict(lambda: np.zeros(hasher.width, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for _, _, columns in hasher.sparse_parts(texts):
                    totals[language.as_py()] += np.bincount(
                        columns, minlength=hasher.width
                    )
    for language, counts in totals.items():
        columns = np.flatnonzero(counts[1:]).astype(np.int32) + 1
        rows = np.full(len(columns), languages.index(language), np.int32)
        yield pa.record_batch({"row": rows, "column": columns, "n": counts[columns]})


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to lowercase code points, and others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    lowered = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(lowered, np.uint32)
