"""Allows or blocks URLs using host and path rules and a host blocklist.

Each URL generates one candidate key per rule that could match it. The candidate keys of all URLs
form the universe of a Bloom filter cascade whose members are the rules, so each task can determine
exactly which candidates are rules without a join on the pages.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from graphweft.llm.arrays import to_list_array
from graphweft.llm.bloom_cascade import BloomCascade
from graphweft.llm.runtime import (
    make_batch_udf,
    stage_table,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)
from graphweft.plans.skew import salted_lookup_join

# Keywords that indicate a gambling, pornography, drug, spam or tracking host.
BLOCKED_HOST_KEYWORDS = (
    "ads adult bet bets betting casino escort gambling pills poker porn spam tracker viagra xxx"
).split()

# Rule kinds in ascending precedence, used to break ties between equally specific matches.
_RULE_KINDS = ("listed", "allow", "block")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    *,
    max_cascade_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) for each ``url``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest rule wins, with ties broken by the longer host, then by ``block``;
    ``rule`` is the winner's host and path. If no rule matches, ``rule`` is null and the URL is
    blocked only if its host equals, or is a subdomain of, a ``host`` in ``blocked_hosts``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rules without a
    host or a valid verdict are ignored, a rule without a path covers its whole host, and duplicates
    count once. If the cascade would exceed ``max_cascade_bytes``, this falls back to a salted join
    with the same result.
    """
    all_rules = _build_rule_keys(rules, blocked_hosts)
    # Small enough to collect: rules have few distinct host depths and path lengths.
    shapes = all_rules.select(
        "kind", size(_split_host_labels(col("host"))), length("path")
    ).distinct()
    candidates = _candidate_rules(sorted(shapes.collect()))
    pages, temp_col = pages.withColumns(
        parse_host_and_path(sanitize_text("url"))
    ), temp_column_name(pages)
    universe = pages.select(explode(candidates).alias("offer")).select(
        _hash_rule_key("offer").alias("key")
    )
    rule_keys = all_rules.select(_hash_rule_key(struct("*")).alias("key"))
    if cascade := BloomCascade.build(rule_keys, universe, max_cascade_bytes):
        pages = pages.withColumn(temp_col, candidates)
        pages = pages.withColumn(
            temp_col, _best_rule_by_cascade(pages, col(temp_col), cascade)
        )
    else:
        pages = _best_rule_by_join(pages, candidates, rule_keys, temp_col)
    best_rule = col(temp_col)
    result = struct(
        when(
            best_rule["kind"] != "listed", concat(best_rule["host"], best_rule["path"])
        ).alias("rule"),
        when(best_rule["kind"] != "allow", "block").otherwise("allow").alias("verdict"),
    )
    return with_struct_fields(pages, result).drop(temp_col)


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the lowercased host and the path after the first ``://``, without query or fragment."""
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def build_host_blocklist(pages: DataFrame) -> DataFrame:
    """Build a blocklist of the crawled hosts that contain a word in ``BLOCKED_HOST_KEYWORDS``."""
    hosts = pages.select(
        parse_host_and_path(sanitize_text("url"))["host"].alias("host")
    )
    return hosts.where(
        arrays_overlap(split("host", "[^a-z]+"), lit(BLOCKED_HOST_KEYWORDS))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _hash_rule_key(entry: Column | str) -> Column:
    entry = col(entry) if isinstance(entry, str) else entry
    composite_key = concat_ws("?", entry["kind"], entry["host"], entry["path"])
    return unhex(substring(sha2(composite_key, 256), 1, 32))


def _build_rule_keys(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """Return the distinct ``(kind, host, path)`` rows of all valid rules and blocked hosts."""
    entries = rules.where(col("verdict").isin("allow", "block"))
    entries = entries.selectExpr(
        "verdict AS kind", "host", "coalesce(path, '') AS path"
    )
    if blocked_hosts is not None:
        entries = entries.union(blocked_hosts.selectExpr("'listed'", "host", "''"))
    entries = entries.withColumn("host", _lower_ascii(col("host"))).where("host != ''")
    return stage_table(entries.distinct())


def _candidate_rules(shapes: list[tuple[str, int, int]]) -> Column:
    """Build the one rule that would match the URL for each shape ``(kind, labels, path length)``.

    Each candidate is a struct that sorts by precedence.
    """

    def build_candidate(shape: Column) -> Column:
        labels = _split_host_labels(col("host"))
        host = array_join(F.slice(labels, -shape["labels"], shape["labels"]), ".")
        path = substring("path", 1, shape["length"])
        return struct(
            (shape["kind"] != "listed").alias("is_rule"),
            (length(host) + length(path)).alias("length"),
            length(host).alias("host_length"),
            array_position(lit(list(_RULE_KINDS)), shape["kind"]).alias("rank"),
            shape["kind"].alias("kind"),
            host.alias("host"),
            path.alias("path"),
        )

    shape_array = array(*(struct(*map(lit, shape)) for shape in shapes))
    return transform(
        shape_array.cast("ARRAY<STRUCT<kind STRING, labels INT, length INT>>"),
        build_candidate,
    )


def _best_rule_by_cascade(
    pages: DataFrame, candidates: Column, cascade: BloomCascade
) -> Column:
    broadcast_cascade = pages.sparkSession.sparkContext.broadcast(cascade)

    def check_membership(keys: pa.Array) -> pa.Array:
        offsets = keys.offsets.to_numpy()
        return to_list_array(
            broadcast_cascade.value.contains(keys.flatten()), offsets - offsets[0]
        )

    membership_udf = make_batch_udf(
        pages.sparkSession, check_membership, "ARRAY<BOOLEAN>"
    )
    match_flags = membership_udf(transform(candidates, _hash_rule_key))
    return array_max(
        zip_with(
            match_flags,
            candidates,
            lambda is_match, candidate: when(is_match, candidate),
        )
    )


def _best_rule_by_join(
    pages: DataFrame, candidates: Column, rule_keys: DataFrame, output_col: str
) -> DataFrame:
    exploded = (
        pages.select("host", "path").distinct().withColumn("offer", explode(candidates))
    )
    matches = salted_lookup_join(
        stage_table(exploded.withColumn("key", _hash_rule_key("offer"))),
        rule_keys,
        "key",
        "left_semi",
    )
    best_rules = matches.groupBy("host", "path").agg(F.max("offer").alias(output_col))
    nested_pages = pages.select("host", "path", struct("*").alias("page"))
    return salted_lookup_join(
        nested_pages, best_rules, ["host", "path"], "left"
    ).select("page.*", output_col)
