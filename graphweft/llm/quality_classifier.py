"""Text quality classifier based on two compression dictionaries.

One zstandard dictionary is trained on good text and one on bad text. A text similar to the good
examples compresses better with the first. The difference between its two compressed sizes, per byte
of text, is its *margin*, which a logistic function maps to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from graphweft.llm.logistic import fit_logistic, sigmoid
from graphweft.llm.runtime import (
    make_batch_udf,
    to_struct_array,
    stage_table,
    sanitize_text,
    with_struct_fields,
)

GOOD, BAD = 1, 0

# Compress in blocks; otherwise a long text would mostly match itself instead of the dictionary.
_BLOCK_BYTES = 1024
# Margins of short texts are noisy, so smooth them with a prior of this many bytes at usual_margin.
_PRIOR_BYTES = 256
_ZSTD_LEVEL = 3
_CALIBRATION_STRIDE = 3
_MIN_TRAINING_BLOCKS = 100
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the calibration ``score = sigmoid(slope * margin + intercept)``."""

    good: bytes
    bad: bytes
    usual_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``margin``.

        The full ``text`` is scored without truncation. A null or empty text scores 0. No shuffle
        is required.
        """
        return with_struct_fields(docs, self._judgement(docs.sparkSession))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows for which ``classify`` predicts 1, without adding columns."""
        return docs.where(self._judgement(docs.sparkSession)["predicted"] == GOOD)

    def margins(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the bytes saved by the good dictionary over the bad one, per byte of each text."""
        compress_good = _make_compressor(self.good).compress
        compress_bad = _make_compressor(self.bad).compress

        def compute_margin(text: bytes) -> float:
            bytes_saved = sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _blocks(text)
            )
            return (bytes_saved + _PRIOR_BYTES * self.usual_margin) / (
                len(text) + _PRIOR_BYTES
            )

        return np.fromiter(map(compute_margin, texts), float)

    def _judgement(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            encoded = texts.cast(pa.binary()).to_pylist()
            margins = model.margins(encoded)
            scores = sigmoid(model.slope * margins + model.intercept) * list(
                map(bool, encoded)
            )
            return to_struct_array(
                score=scores, predicted=(scores >= 0.5).astype(np.int32), margin=margins
            )

        return make_batch_udf(
            spark, predict_batch, "score DOUBLE, predicted INT, margin DOUBLE"
        )(sanitize_text())


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 2000,
    example_chars: int = 8000,
    dictionary_bytes: int = 256 << 10,
) -> CompressionClassifier:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 is good).

    Training uses a hash-based sample of up to ``examples_per_class`` documents per class, each
    limited to a passage of ``example_chars`` characters. A third of the sample is held out from
    dictionary training to calibrate the score, weighted by the class counts of all labels.

    Duplicate labels count once. Null and conflicting labels, null ids and empty texts are ignored.
    If either class has no examples, the score falls back to the smoothed fraction of good labels.
    """
    valid_labels = _get_valid_labels(docs, labels)
    class_counts = {GOOD: 0, BAD: 0} | dict(
        valid_labels.groupBy("label").count().collect()
    )
    examples = _sample_texts_by_class(
        docs, valid_labels, examples_per_class, example_chars
    )
    if not all(examples.values()):
        log_odds = math.log((class_counts[GOOD] + 1) / (class_counts[BAD] + 1))
        return CompressionClassifier(b"", b"", intercept=log_odds)
    dictionaries, holdout = {}, {}
    for label, texts in examples.items():
        holdout[label] = texts[::_CALIBRATION_STRIDE]
        train_texts = [text for i, text in enumerate(texts) if i % _CALIBRATION_STRIDE]
        dictionaries[label] = _train_dictionary(train_texts or texts, dictionary_bytes)
    model = CompressionClassifier(dictionaries[GOOD], dictionaries[BAD])
    return _calibrate(model, holdout, class_counts)


def _get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    consistent_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .where(col("label").isin(GOOD, BAD))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
    )
    return stage_table(
        consistent_labels.drop("highest").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )


def _sample_texts_by_class(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int
) -> dict[int, list[bytes]]:
    """Return distinct passages from up to ``max_docs`` documents per class, in deterministic order."""
    good_sample, bad_sample = (
        labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
        for label in (GOOD, BAD)
    )
    start = pmod(F.hash("text"), greatest(length("text") - max_chars + 1, lit(1))) + 1
    passages = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(good_sample.union(bad_sample)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(substring("text", start, max_chars)).alias("passage"))
        .select(xxhash64("passage"), "label", "passage")
    )
    examples = {GOOD: [], BAD: []}
    for _, label, passage in sorted(set(passages.collect())):
        if passage:
            examples[label].append(passage.encode())
    return examples


def _calibrate(
    model: CompressionClassifier,
    examples: dict[int, list[bytes]],
    class_counts: dict[int, int],
) -> CompressionClassifier:
    """Calibrate with Platt scaling, whose smoothed targets keep the fit finite on separable data."""
    sample_counts = np.array([len(examples[GOOD]), len(examples[BAD])])
    class_priors = np.array([class_counts[GOOD], class_counts[BAD]]) / sum(
        class_counts.values()
    )
    model = replace(model, usual_margin=float(np.median(model.margins(examples[GOOD]))))
    margins = model.margins([*examples[GOOD], *examples[BAD]])
    margin_std = margins.std() or 1.0
    slope, intercept = fit_logistic(
        features=np.column_stack([margins / margin_std, np.ones(len(margins))]),
        targets=np.repeat(
            [1 - 1 / (sample_counts[0] + 2), 1 / (sample_counts[1] + 2)], sample_counts
        ),
        weights=np.repeat(
            class_priors * sample_counts.sum() / sample_counts, sample_counts
        ),
        ridge=_RIDGE_PENALTY,
    )
    return replace(model, slope=float(slope / margin_std), intercept=float(intercept))


def _blocks(text: bytes) -> list[bytes]:
    num_blocks = math.ceil(len(text) / _BLOCK_BYTES)
    return [
        text[len(text) * k // num_blocks : len(text) * (k + 1) // num_blocks]
        for k in range(num_blocks)
    ]


def _train_dictionary(texts: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text if there is too little data."""
    blocks = [block for text in texts for block in _blocks(text)]
    content = b"".join(blocks)
    if len(content) < _MIN_TRAINING_BLOCKS * _BLOCK_BYTES:
        return content[:max_bytes]
    return zstandard.train_dictionary(
        max_bytes, blocks, k=200, d=6, level=_ZSTD_LEVEL
    ).as_bytes()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_ZSTD_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
