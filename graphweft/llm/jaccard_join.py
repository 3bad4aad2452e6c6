"""Exact Jaccard similarity self-join of documents on word shingles, using T-occurrence search.

1. Documents with identical shingle sets collapse into one *set*, identified by their smallest id.
2. A set is pruned if too many of its shingles occur in no other set. In most corpora this
   eliminates nearly all sets.
3. The remaining sets are grouped into *families* by their rarest shingles (prefix filtering), and
   families are split into blocks of bounded size. Two sets can match only if their families share
   such a shingle.
4. Each task builds an inverted index on one block (the *host*) and probes it with the sets of
   candidate blocks (the *guests*) using DivideSkip. It emits match counts and a spanning forest
   rather than all matching pairs.
5. The connected components of the forests are the near-duplicate clusters.

Shingles and sets are compared by 63-bit and 128-bit hashes respectively. Nothing else is
approximate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from graphweft.llm.arrays import to_list_array, sizes_to_offsets
from graphweft.llm.divide_skip import InvertedIndex
from graphweft.llm.runtime import (
    make_batch_udf,
    to_struct_array,
    stage_table,
    sanitize_text,
)
from graphweft.llm.words import TokenizedTexts
from graphweft.operators.components import connected_components
from graphweft.plans.ordering import top_per_group
from graphweft.plans.settings import get_shuffle_partitions
from graphweft.plans.skew import join_many_to_many, salted_lookup_join

_LARGEST_HASH = 2**63 - 1
# Step 2 samples a fraction of the hash range equal to this margin times (1 - threshold), the
# fraction of shingles that a match may be missing.
_SIEVE_MARGIN = Fraction(5, 3)
_TILE = ("host", "host_block", "guest_block")
_FINDING = pa.struct([("src", pa.int64()), ("dst", pa.int64()), ("links", pa.int64())])
_FINDINGS_PER_BATCH = 10_000
_BRANCHES = 24


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and A to Z are lowercased. A text with fewer than ``width``
    words forms one shingle; a null text or one without words has no shingles and never matches.
    Texts are never truncated. Rows sharing a ``doc_id`` are one document, and if their texts
    differ, one is selected by hash. Columns other than ``doc_id`` and ``text`` are ignored.

    ``block_sets`` and ``block_shingles`` are approximate limits on the sets and shingles per block.
    They control task size and do not affect the result.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    block_sets: int = 500
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )

    def classes(self, docs: DataFrame, *, count_links: bool = True) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, n_links)`` for each non-null id.

        ``component_id`` is the smallest id in the document's cluster, and ``n_links`` is its match
        count. Counting matches requires comparing all distinct texts in a cluster, block by block.
        If ``count_links`` is false, that column is omitted and a large cluster is not searched
        further once it is known to be connected.
        """
        columns = ["doc_id", "n_shingles", "component_id"] + ["n_links"] * count_links
        return self._classes(docs, count_links).select(*columns)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per cluster, the one with the smallest id, plus all rows with a null id."""
        canonical = self._classes(docs, count_links=False).where(
            "doc_id = component_id"
        )
        canonical = stage_table(canonical.select("doc_id", "version")).hint(
            "shuffle_hash"
        )
        version = xxhash64(sanitize_text()).alias("version")
        rows = docs.select("doc_id", version, struct("*").alias("row"))
        rows = rows.join(canonical, ["doc_id", "version"], "left_semi")
        tiebreaker = [xxhash64(col("row").cast("string"))]
        deduplicated = top_per_group(rows, ["doc_id", "version"], tiebreaker, 1).select(
            "row.*"
        )
        return deduplicated.union(docs.where(col("doc_id").isNull()))

    def _classes(self, docs: DataFrame, count_links: bool) -> DataFrame:
        texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        texts = texts.where("doc_id IS NOT NULL").withColumn(
            "version", xxhash64("text")
        )
        members, candidates = self._sieve(texts)
        sets = self._whole_sets(texts, candidates)
        matches = self._link(sets, count_links)
        link_counts = matches.groupBy(col("src").alias("id")).agg(
            F.sum("links").alias("links")
        )
        clusters = stage_table(_cluster_matches(matches).join(link_counts, "id"))
        return salted_lookup_join(members, clusters, "id", "left").selectExpr(
            "doc_id",
            "version",
            "n_shingles",
            "if(n_shingles = 0, doc_id, coalesce(component, id)) AS component_id",
            "if(n_shingles = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
        )

    def _shingled(self, texts: DataFrame, share: Fraction) -> DataFrame:
        """Replace ``text`` with the size, digest and sampled shingles of its shingle set.

        ``share`` is the fraction of the hash range to sample.
        """
        schema = "n_shingles LONG, digest BINARY, shingles ARRAY<LONG>"
        build_sets = partial(
            _build_shingle_sets, self.width, int(_LARGEST_HASH * min(share, 1))
        )
        set_col = make_batch_udf(texts.sparkSession, build_sets, schema)(col("text"))
        return texts.withColumn("set", set_col).select("*", "set.*").drop("text", "set")

    def _sieve(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-set mapping, and one document per set that may have a match.

        Only shingles in part of the hash range are counted, but across all documents. This can
        only underestimate the shingles unique to a set, so there are no false negatives.
        """
        sketches = stage_table(
            self._shingled(texts, (1 - self.threshold) * _SIEVE_MARGIN)
        )
        min_version = F.min(struct("version", "digest", "n_shingles")).alias("text")
        documents = stage_table(
            sketches.groupBy("doc_id").agg(min_version).select("doc_id", "text.*")
        )
        sets = documents.groupBy("digest").agg(
            expr("min(doc_id) id"), expr("count(*) copies")
        )
        members = stage_table(
            salted_lookup_join(documents, stage_table(sets), "digest")
        )
        unshared_counts = (
            sketches.withColumn("holder", xxhash64("digest"))
            .select("holder", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("holder").alias("holder"), F.max("holder").alias("last"))
            .where("holder = last")
            .groupBy("holder")
            .agg(count("*").alias("unshared"))
        )
        candidates = (
            members.where("doc_id = id AND n_shingles > 0")
            .withColumn("holder", xxhash64("digest"))
            .join(unshared_counts, "holder", "left")
            .where(
                expr("n_shingles - coalesce(unshared, 0)")
                >= _min_shingle_count(self.threshold)
            )
        )
        return members, stage_table(candidates.select("doc_id", "version", "copies"))

    def _whole_sets(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        join_keys = ["doc_id", "version"]
        selected = texts.join(
            candidates.hint("shuffle_hash"), join_keys
        ).dropDuplicates(join_keys)
        sets = self._shingled(selected, Fraction(1))
        return stage_table(
            sets.selectExpr("doc_id AS id", "copies", "n_shingles", "shingles")
        )

    def _rare_shingles(self, sets: DataFrame) -> DataFrame:
        """Return ``(id, shingle, first, leading)`` for each set's rarest shared shingles.

        If two sets match, their rarest common shingle is included for both, and is ``leading``
        for the smaller set. ``first`` is the smallest id of a set containing the shingle.
        """
        postings = sets.select("id", "n_shingles", explode("shingles").alias("shingle"))
        stats = postings.groupBy("shingle").agg(
            expr("count(*) length"), expr("min(id) first")
        )
        shared = salted_lookup_join(
            postings, stage_table(stats.where("length > 1")), "shingle"
        )
        frequency_window = Window.partitionBy("id").orderBy(desc("length"), "shingle")
        equal_size_overlap = 2 * self.threshold / (1 + self.threshold)
        return stage_table(
            shared.withColumn("place", row_number().over(frequency_window))
            .where(col("place") >= _min_shingle_count(self.threshold))
            .withColumn(
                "leading", col("place") >= _min_shingle_count(equal_size_overlap)
            )
            .drop("length", "place")
        )

    def _link(self, sets: DataFrame, count_links: bool) -> DataFrame:
        """Return ``(src, dst, links)``: edges spanning each cluster, and partial match counts."""
        rare = self._rare_shingles(sets)
        family = expr("named_struct('name', min(first), 'connected', false) AS family")
        assignments = self._in_blocks(rare.groupBy("id", "n_shingles").agg(family))
        multi_block = assignments.where("blocks > 1")
        if count_links or multi_block.isEmpty():
            return self._search(sets, assignments, _related_tiles(rare, assignments))
        first_block_tiles = multi_block.selectExpr(
            "family AS host",
            "0L AS host_block",
            "family AS guest",
            "block AS guest_block",
        )
        first_pass = self._search(sets, assignments, first_block_tiles.distinct())
        large_clusters = _cluster_matches(first_pass).where(
            col("size") > self.block_sets
        )
        regrouped = assignments.join(large_clusters, "id", "left").selectExpr(
            "id",
            "n_shingles",
            "nvl2(component, named_struct('name', component, 'connected', true), family) AS family",
        )
        assignments = self._in_blocks(regrouped)
        return first_pass.union(
            self._search(sets, assignments, _related_tiles(rare, assignments))
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each family, adding its number of ``blocks`` and each set's ``block``."""
        members = stage_table(members)
        load = greatest(
            count("*") / self.block_sets, F.sum("n_shingles") / self.block_shingles
        )
        n_blocks = least(ceil(load), count("*"))
        families = members.groupBy("family").agg(n_blocks.alias("blocks"))
        joined = salted_lookup_join(members, stage_table(families), "family")
        return stage_table(joined.withColumn("block", pmod(xxhash64("id"), "blocks")))

    def _search(
        self, sets: DataFrame, places: DataFrame, tiles: DataFrame
    ) -> DataFrame:
        """Index each tile's host block and probe it with the sets of its guest blocks."""
        is_self_join = "(host = guest AND host_block = guest_block)"
        build = tiles.groupBy(*_TILE).agg(expr(f"any({is_self_join}) AS asks"))
        build = build.selectExpr(
            *_TILE, "host family", "host_block block", "true listed", "asks"
        )
        probe = tiles.where(f"NOT {is_self_join}")
        sides = build.union(
            probe.selectExpr(*_TILE, "guest", "guest_block", "false", "true")
        )
        roles = places.select("id", "family", "block").join(sides, ["family", "block"])
        roles = stage_table(roles.drop("family", "block")).hint("shuffle_hash")
        partitioned = sets.join(roles, "id").repartition(
            get_shuffle_partitions(sets.sparkSession), *_TILE
        )
        ordered = partitioned.sortWithinPartitions(*_TILE, desc("listed"), "id")
        entries = ordered.select(
            struct(*_TILE).cast("string").alias("tile"), *_TileEntry._fields[1:]
        )
        search = partial(_search_tiles, self.threshold)
        return stage_table(entries.mapInArrow(search, "src LONG, dst LONG, links LONG"))


class _TileEntry(NamedTuple):
    """A set in a tile, where it is indexed (``listed``), probes the index (``asks``), or both."""

    tile: str
    listed: bool
    asks: bool
    id: int
    copies: int
    shingles: np.ndarray


def _min_shingle_count(share: Fraction) -> Column:
    """Return ``ceil(n_shingles * share)`` using integer arithmetic."""
    num, denom = share.numerator, share.denominator
    return expr(f"(n_shingles * {num} + {denom - 1}) div {denom}")


def _cluster_matches(matches: DataFrame) -> DataFrame:
    return connected_components(matches.where("dst IS NOT NULL"))


def _related_tiles(rare: DataFrame, places: DataFrame) -> DataFrame:
    """Return each block pair that may contain a new match once, with the larger family as host."""
    family_shingles = (
        rare.join(places.selectExpr("id", "struct(blocks, family) AS side"), "id")
        .groupBy("shingle", "side")
        .agg(expr("any(leading) AS leading"))
    )
    family_shingles = stage_table(family_shingles)
    leading_shingles = family_shingles.where("leading").selectExpr(
        "shingle", "side AS other"
    )
    family_pairs = (
        join_many_to_many(family_shingles, leading_shingles, "shingle")
        .where("side != other OR NOT side.family.connected")
        .selectExpr("greatest(side, other) AS host", "least(side, other) AS guest")
        .distinct()
    )
    return stage_table(
        family_pairs.withColumn(
            "host_block", expr("explode(sequence(0L, host.blocks - 1))")
        )
        .withColumn("lowest", expr("if(host = guest, host_block, 0L)"))
        .withColumn("guest_block", expr("explode(sequence(lowest, guest.blocks - 1))"))
        .selectExpr(
            "host.family AS host", "host_block", "guest.family AS guest", "guest_block"
        )
    )


def _build_shingle_sets(width: int, highest: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = TokenizedTexts.of(pc.ascii_lower(texts)).shingles(
        width, short_texts=True
    )
    sizes, digests, samples = [], [], []
    for shingles in np.split((hashes >> 1).view(np.int64), offsets[1:-1]):
        shingles.sort()
        distinct = np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
        sizes.append(len(distinct))
        digests.append(xxhash.xxh3_128_digest(distinct.tobytes()))
        samples.append(distinct[: distinct.searchsorted(highest, side="right")])
    lists = to_list_array(
        np.concatenate(samples), sizes_to_offsets([len(s) for s in samples])
    )
    return to_struct_array(n_shingles=sizes, digest=digests, shingles=lists)


def _search_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(
        chain.from_iterable(map(_iter_tile_entries, batches)), lambda entry: entry.tile
    )
    matches = chain.from_iterable(
        _search_tile(threshold, entries) for _, entries in tiles
    )
    for rows in batched(matches, _FINDINGS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _FINDING))


def _iter_tile_entries(batch: pa.RecordBatch) -> Iterator[_TileEntry]:
    *scalar_columns, sets = batch.columns
    shingles = (row.values.to_numpy() for row in sets)
    return map(_TileEntry, *(column.to_pylist() for column in scalar_columns), shingles)


def _search_tile(
    threshold: Fraction, entries: Iterator[_TileEntry]
) -> Iterable[tuple[int, int | None, int]]:
    """Index the tile's ``listed`` sets, which must come first, and stream the rest as probes."""
    indexed, probes = [], ()
    for entry in entries:
        if not entry.listed:
            probes = chain([entry], entries)
            break
        indexed.append(entry)
    if not indexed:
        return
    index = InvertedIndex([entry.shingles for entry in indexed])
    copies = np.array([entry.copies for entry in indexed])
    link_counts = np.zeros_like(copies)
    tree_ids = np.arange(len(indexed))
    self_probes = ((entry, i + 1) for i, entry in enumerate(indexed) if entry.asks)
    for query, min_index in chain(self_probes, ((probe, 0) for probe in probes)):
        matches = index.similar(query.shingles, threshold, min_index)
        if len(matches):
            link_counts[matches] += query.copies
            yield query.id, None, int(copies[matches].sum())
            # Any match can represent its tree; rotating the choice avoids high-degree vertices.
            matches = np.roll(matches, query.id % len(matches))
            matched_trees, representatives = np.unique(
                tree_ids[matches], return_index=True
            )
            ids = [query.id, *(indexed[i].id for i in matches[representatives])]
            yield from ((ids[k // _BRANCHES], ids[k], 0) for k in range(1, len(ids)))
            tree_ids[np.isin(tree_ids, matched_trees)] = matched_trees[0]
    yield from (
        (indexed[i].id, None, int(link_counts[i])) for i in np.flatnonzero(link_counts)
    )
