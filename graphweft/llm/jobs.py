"""Jobs that run each operator on a full table of a data directory, with production settings.

A data directory contains these tables as ``<name>.parquet``:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
- ``labels``: ``doc_id`` and ``quality`` (1 for good, 0 for bad) for a subset of the documents
- ``benchmark``: ``item_id`` and ``text``
- ``pages``: ``page_id``, ``url`` and ``html``

Jobs that train a model hold out a fixed fold of the documents and flag it, so that the model can
be evaluated on unseen text.
"""

from __future__ import annotations

import os
import string
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    sha2,
    size,
    transform,
)

from graphweft.llm.bpe import BytePairEncoder
from graphweft.llm.decontamination import find_leaks
from graphweft.llm.jaccard_join import JaccardJoin
from graphweft.llm.language_id import fit_language_model
from graphweft.llm.line_rules import clean_lines
from graphweft.llm.lm_scoring import fit_suffix_tree
from graphweft.llm.pii import fit_span_classifier
from graphweft.llm.pii_labelers import BASE_KINDS
from graphweft.llm.quality_classifier import fit_compression_classifier
from graphweft.llm.runtime import configure_arrow_batch_size
from graphweft.llm.url_filter import (
    BLOCKED_HOST_KEYWORDS,
    filter_urls,
    build_host_blocklist,
)
from graphweft.llm.warc import read_archives, write_archives
from graphweft.plans.checkpoints import new_scratch_path
from graphweft.sources.tables import table_path

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

TOKENIZER_FILE = "word_bpe_49k.json"

_LOWER_ASCII_SQL = (
    f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session's Arrow batch size for text, then read a table from ``data_dir``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def load_default_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairEncoder:
    """Load the ``TOKENIZER_FILE`` encoder from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairEncoder(spark, Path(directory, TOKENIZER_FILE))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a compression classifier trained on good and bad examples."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scored = fit_compression_classifier(docs, labels.where(~held_out)).classify(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(width=4, threshold=Fraction(85, 100)).classes(docs)


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII_SQL.format("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingled AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i + 1 : i + 4], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
links AS (
    SELECT l.doc_id AS src, r.doc_id AS dst FROM sized l JOIN sized r USING (shingle)
    WHERE src <> dst GROUP BY src, dst, l.size, r.size
    HAVING 100 * count(*) >= 85 * (l.size + r.size - count(*))),
reaches(root, id) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT root, dst FROM reaches JOIN links ON src = id)
SELECT root AS doc_id, (SELECT count(*) FROM shingled s WHERE s.doc_id = root) AS n_shingles,
       min(id) AS component_id, (SELECT count(*) FROM links WHERE src = root) AS n_links
FROM reaches GROUP BY root
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the most similar item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    similarity = array_max("leaks.similarity")
    closest = get(
        "leaks", (array_position("leaks.similarity", similarity) - 1).cast("int")
    )
    return docs_with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(similarity, lit(0.0)).alias("similarity"),
        closest["item_id"].alias("closest_item"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its character n-grams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = fit_language_model(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a host keyword blocklist."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    verdicts = filter_urls(pages, rules, build_host_blocklist(pages))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS parts,
           {_LOWER_ASCII_SQL.format("parts['h']")} AS host, parts['p'] AS path,
           list_has_any(regexp_split_to_array(host, '[^a-z]+'), {BLOCKED_HOST_KEYWORDS}) AS unwanted
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(rule_verdict, if(unwanted, 'block', 'allow')) AS verdict
FROM urls LEFT JOIN rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoder = load_default_encoder(spark, tokenizer_dir)
    return encoder.encode(docs, and_decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model and a unigram model."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=7)
    )
    return fit_suffix_tree(docs.where("NOT held_out")).score(
        docs, keep=["doc_id", "held_out"]
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, storing duplicate payloads as revisit records, and read them back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = read_archives(
        write_archives(pages, output_dir or new_scratch_path(spark, "warc"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referring AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with a count per base kind."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    detected = fit_span_classifier(docs).find(docs)
    detected = detected.withColumn(
        "base", format_spans(F.filter("spans", lambda span: span["base"]))
    )
    return detected.select(
        "doc_id",
        *(
            expr(f"bigint(regexp_count(base, '{kind}')) AS n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2("base", 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level cleaning and report what was removed and whether each document is kept."""
    return clean_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "lost_share"),
        *(
            "n_lines",
            "n_punctuation_lines",
            "n_navigation_lines",
            "n_boilerplate_lines",
        ),
    )


JOBS = (
    quality_scores,
    near_duplicate_classes,
    benchmark_leaks,
    document_languages,
    url_verdicts,
    token_digests,
    language_model_scores,
    archived_pages,
    personal_data_spans,
    rule_verdicts,
)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % of`` equals ``fold``; a null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
