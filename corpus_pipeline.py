"""Prepare raw documents for training: filter, deduplicate, decontaminate, redact, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. Every stage but the last preserves its input schema, so extra columns
pass through regardless of their names. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from graphweft import build_session
from graphweft.llm.decontamination import decontaminate
from graphweft.llm.jaccard_join import JaccardJoin
from graphweft.llm.jobs import load_default_encoder, read_corpus_table
from graphweft.llm.pii import fit_span_classifier
from graphweft.llm.quality_classifier import fit_compression_classifier
from graphweft.llm.runtime import configure_arrow_batch_size, stage_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects or whose text is null or empty."""
    labels = read_corpus_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return fit_compression_classifier(docs, labels).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id.

    Rows with a null id are kept, as is one row for each id whose text has no words.
    """
    configure_arrow_batch_size(spark)
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. Null text stays null."""
    redacted = fit_span_classifier(docs).redact(docs)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and SHA-256 hashes of the ids and of the decoded text.

    Null or empty text produces no tokens.
    """
    configure_arrow_batch_size(spark)
    encoder = load_default_encoder(spark)
    summary_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        encoder.encode(docs, and_decode=True).withColumns(summary_cols).drop("decoded")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
