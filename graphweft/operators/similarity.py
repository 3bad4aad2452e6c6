"""Exact common-neighbour similarity and recommendations, without enumerating all account pairs.

*High-degree* accounts, which follow very many others, cause a quadratic blow-up when their
followees are paired with each other or joined to each of their followers. Only low-degree accounts
are therefore expanded. Accounts adjacent to the same set of high-degree accounts form a *group*
(the ``circle`` column). The high-degree contribution is computed once per group, and only its top
candidates, which provably include the final results, are joined to the members. No qualifying pair
is lost.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from graphweft.operators.edges import (
    links,
    reverse,
    aggregate_two_hop_pairs,
    join_endpoints,
)
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import union_by_name
from graphweft.plans.ordering import add_row_numbers_per_key, top_per_group
from graphweft.plans.settings import get_hot_fan_out
from graphweft.plans.skew import (
    HotKeys,
    repartition_to_fit_memory,
    join_many_to_many,
    salted_lookup_join,
)

_GROWTH_PER_TIER = 4


def recommend_follows(edges: DataFrame, count: int) -> DataFrame:
    """Recommend ``count`` new accounts per id, ranked by how many of its followees follow them.

    Returns ``(id, place, candidate, via, follows_you)``; ties go to the smallest candidate.
    """
    follows = materialize(links(edges))
    high_degree_ids = _find_high_degree_ids(
        follows, follows, saving="fan_out * (contacts - circles)"
    )
    if high_degree_ids.isEmpty():
        path_counts = [_count_two_hop_paths(follows, follows)]
    else:
        path_counts = _count_paths_by_group(follows, high_degree_ids, count)
    # Each DataFrame is already partitioned by source, so take the top rows before the union.
    top_k = union_by_name(
        top_per_group(df, ["src"], [desc("via"), "dst"], count) for df in path_counts
    )
    followers = reverse(follows).withColumn("follows_you", lit(True))
    return top_k.join(followers, ["src", "dst"], "left").selectExpr(
        "src AS id",
        "place",
        "dst AS candidate",
        "via",
        "follows_you IS NOT NULL AS follows_you",
    )


def find_similar_audiences(edges: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Find the top ``count`` accounts per id by Jaccard similarity of their followers.

    Returns ``(id, place, other_id, shared, jaccard)`` for pairs with at least ``min_shared``
    common followers; ties go to the smallest other id.
    """
    all_links = materialize(links(edges))
    in_degrees = all_links.groupBy("dst").agg(F.count("*").alias("size"))
    follows = materialize(
        salted_lookup_join(
            all_links, in_degrees.where(col("size") >= min_shared), "dst"
        )
    )
    high_degree_ids = _find_high_degree_ids(
        follows, reverse(follows), saving="pow(contacts, 2) - pow(circles, 2)"
    )
    has_high_degree = not high_degree_ids.isEmpty()
    from_high, from_low = (
        _split_by_high_degree(follows, "src", high_degree_ids)
        if has_high_degree
        else (None, follows)
    )
    left = from_low.selectExpr("src AS follower", "dst AS src", "size AS src_size")
    right = from_low.selectExpr("src AS follower", "dst", "size AS dst_size")
    cooccurrences = join_many_to_many(left, right, "follower").where("src < dst")
    cooccurrences = cooccurrences.selectExpr(
        "src", "dst", "src_size + dst_size AS sizes", "1L AS shared"
    )
    fan_outs = from_low.groupBy("src").count()
    expected_rows = (
        fan_outs.selectExpr("sum(count * (count - 1) DIV 2)").first()[0] or 0
    )
    if has_high_degree:
        groups, contacts = _circles(
            from_high.selectExpr("dst AS id", "size", "src AS prolific")
        )
        nearest = materialize(
            _find_nearest_in_groups(groups, contacts, count, min_shared)
        )
        cooccurrences = cooccurrences.union(nearest)
        expected_rows = expected_rows + nearest.count()
    # Repartition first: map-side aggregation would hold all pairs of a task's followers in memory.
    cooccurrences = repartition_to_fit_memory(
        cooccurrences, expected_rows, "src", "dst"
    )
    pairs = cooccurrences.groupBy("src", "dst", "sizes").agg(
        F.sum("shared").alias("shared")
    )
    if has_high_degree:
        pairs = _add_common_contacts(materialize(pairs), groups, contacts)
    scored = pairs.where(col("shared") >= min_shared).selectExpr(
        "stack(2, src, dst, dst, src) AS (id, other_id)",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )
    top_k = top_per_group(scored, ["id"], [desc("jaccard"), "other_id"], count)
    return top_k.select("id", "place", "other_id", "shared", "jaccard")


def find_similar_followees(
    edges: DataFrame, threshold: float, min_followees: int
) -> DataFrame:
    """Return ``(a, b, shared, jaccard)`` for pairs with followee similarity >= ``threshold``.

    This is a prefix-filter join (Xiao, Wang, Lin and Yu). With each account's followees ranked
    from least to most popular, a similar pair must share one in the prefix of both lists. Candidate
    pairs come from the prefixes only, so very popular followees generate none. The full overlap is
    then counted for each candidate.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    numer, denom = Fraction(threshold).limit_denominator().as_integer_ratio()
    all_links = materialize(links(edges))
    hot_keys = HotKeys.of(all_links, "src", "dst")
    popularity = all_links.groupBy("dst").agg(F.count("*").alias("popularity"))
    with_popularity = hot_keys.join(all_links, popularity, "dst")
    ranked = add_row_numbers_per_key(
        with_popularity, "src", ["popularity", "dst"], hot_keys
    )
    eligible = ranked.where(col("total") >= min_followees)
    follows = materialize(
        eligible.selectExpr("src", "dst", "total", "total - place + 1 AS rest")
    )

    # From a pair's first common followee on, both lists must still fit the required overlap.
    short_prefixes = follows.where(f"rest * {numer + denom} >= total * {2 * numer}")
    long_prefixes = follows.where(f"rest * {denom} >= total * {numer}")
    prefix_matches = join_many_to_many(
        short_prefixes.toDF("src", "dst", "small", "small_rest"),
        long_prefixes.toDF("other", "dst", "large", "large_rest"),
        "dst",
    ).where(
        "(small < large OR small = large AND src < other) "
        f"AND least(small_rest, large_rest) * {numer + denom} >= (small + large) * {numer}"
    )
    candidates = materialize(
        prefix_matches.selectExpr("src", "other", "small + large AS sizes").distinct()
    )

    probes = join_many_to_many(candidates, follows.select("src", "dst"), "src")
    hot_candidate_keys = HotKeys.of(candidates, "other")
    matches = hot_candidate_keys.join(
        probes, follows.selectExpr("src other", "dst"), ["other", "dst"]
    )
    overlaps = matches.groupBy("src", "other", "sizes").agg(
        F.count("*").alias("shared")
    )
    return overlaps.where(f"shared * {denom} >= (sizes - shared) * {numer}").selectExpr(
        "least(src, other) AS a",
        "greatest(src, other) AS b",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )


def _find_high_degree_ids(
    follows: DataFrame, contacts: DataFrame, saving: str
) -> DataFrame:
    """Return the ids of the accounts to process per group. The choice affects only performance.

    The more accounts count as high-degree, the smaller the groups get, until even the largest
    account is joined to each of its contacts individually. Accounts are therefore bucketed into
    tiers by ``fan_out``, and the cutoff is the tier that saves the most rows. ``contacts`` are edges
    from ``src`` to an account ``dst``; ``saving`` is a SQL expression for the rows saved per account.
    """
    min_fan_out = get_hot_fan_out(follows.sparkSession)
    fan_outs = follows.groupBy("src").agg(F.count("*").cast("double").alias("fan_out"))
    tier_expr = f"int(log({_GROWTH_PER_TIER}, fan_out / {min_fan_out})) AS tier"
    tiers = materialize(
        fan_outs.where(f"fan_out > {min_fan_out}").selectExpr(
            "src dst", "fan_out", tier_expr
        )
    )
    cutoffs = sorted(row.tier for row in tiers.select("tier").distinct().collect())
    if len(cutoffs) > 1:
        above_cutoff = tiers.withColumn("line", explode(lit(cutoffs))).where(
            "line <= tier"
        )
        cutoff_edges = materialize(
            salted_lookup_join(contacts.select("src", "dst"), above_cutoff, "dst")
        )
        signatures = cutoff_edges.groupBy("src", "line").agg(
            expr("bit_xor(xxhash64(dst)) AS circle")
        )
        by_account = salted_lookup_join(
            cutoff_edges, signatures, ["src", "line"]
        ).groupBy("line", "dst", "fan_out")
        counts = by_account.agg(
            expr("count(*) contacts"), expr("count(DISTINCT circle) circles")
        )
        savings = counts.groupBy("line").agg(expr(f"sum({saving}) AS saved"))
        best_cutoff = savings.orderBy(desc("saved"), "line").first()
        tiers = tiers.where(col("tier") >= (best_cutoff.line if best_cutoff else 0))
    return tiers.selectExpr("dst AS id")


def _split_by_high_degree(
    follows: DataFrame, endpoint: str, high_degree_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``follows`` into the edges whose ``endpoint`` is high-degree and all others."""
    flags = high_degree_ids.selectExpr(f"id AS {endpoint}", "true AS marked")
    flagged = materialize(
        salted_lookup_join(follows, flags, endpoint, "left").select(
            *follows.columns, "marked"
        )
    )
    return flagged.where("marked").drop("marked"), flagged.where("marked IS NULL").drop(
        "marked"
    )


def _count_two_hop_paths(
    first_hops: DataFrame, follows: DataFrame, *candidates: DataFrame
) -> DataFrame:
    """Return ``(src, dst, via)``, the number of two-hop paths to each account not yet followed.

    A pair that appears only in ``candidates`` gets a row with a count of zero.
    """
    extra_pairs = [follows.withColumn("followed", lit(True)), *candidates]
    count_aggs = F.count("is_path").alias("via"), F.count("followed").alias("followed")
    pairs = aggregate_two_hop_pairs(
        first_hops.select("src", "dst"), follows, extra_pairs, *count_aggs
    )
    return pairs.where("followed = 0").drop("followed")


def _count_paths_by_group(
    follows: DataFrame, high_degree_ids: DataFrame, count: int
) -> list[DataFrame]:
    """Return two-hop path counts for disjoint sets of ids, covering each id's top ``count``."""
    to_high, to_low = _split_by_high_degree(follows, "dst", high_degree_ids)
    groups, contacts = _circles(to_high.toDF("id", "prolific"))
    members = groups.selectExpr("id AS src", "circle")
    group_candidates = _count_group_candidates(contacts, follows)
    first_hops = materialize(salted_lookup_join(to_low, members, "src", "left"))
    non_member_counts = _count_two_hop_paths(
        first_hops.where("circle IS NULL"), follows
    )
    candidates = materialize(
        _select_top_candidates(members, group_candidates, follows, count)
    )
    member_counts = materialize(
        _count_two_hop_paths(
            first_hops.where("circle IS NOT NULL"), follows, candidates
        )
    )
    with_group = materialize(salted_lookup_join(member_counts, members, "src"))
    combined = salted_lookup_join(
        with_group, group_candidates, ["circle", "dst"], "left"
    )
    return [
        non_member_counts,
        combined.selectExpr("src", "dst", "via + coalesce(offered, 0) AS via"),
    ]


def _circles(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group the ids of an ``(id, prolific)`` table by their set of high-degree contacts.

    Returns each id with its ``circle`` (the smallest id in its group), and one ``(circle, prolific)``
    row per contact of each group. Both DataFrames include the number of ``contacts``. Sets are
    compared by a 128-bit signature, so row size does not depend on set size.
    """
    signature = [
        expr(f"bit_xor(xxhash64({half}, prolific)) AS half{half}") for half in (0, 1)
    ]
    keys = [name for name in contacts.columns if name != "prolific"]
    signatures = materialize(
        contacts.groupBy(keys).agg(F.count("*").alias("contacts"), *signature)
    )
    group_ids = signatures.groupBy("half0", "half1").agg(F.min("id").alias("circle"))
    groups = materialize(
        salted_lookup_join(signatures, group_ids, ["half0", "half1"]).drop(
            "half0", "half1"
        )
    )
    representatives = groups.where("id = circle").select("id", "contacts")
    group_contacts = salted_lookup_join(contacts, representatives, "id").selectExpr(
        "id AS circle", "prolific", "contacts"
    )
    return groups, materialize(group_contacts)


def _add_common_contacts(
    pairs: DataFrame, groups: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add each pair's number of common high-degree contacts to ``shared``.

    They are counted once per pair of groups, by probing the longer contact list with the shorter.
    """
    group_lookup = groups.selectExpr("id", "struct(contacts, circle) AS circle")
    with_groups = join_endpoints(pairs, group_lookup, how="left").selectExpr(
        *pairs.columns,
        "if(src_circle <= dst_circle, src_circle, dst_circle).circle AS circle",
        "if(src_circle <= dst_circle, dst_circle, src_circle).circle AS rival",
    )
    with_groups = materialize(with_groups)
    join_keys = ["circle", "rival"]
    contacts = contacts.select("circle", "prolific")
    group_pairs = materialize(with_groups.select(join_keys).dropna().distinct())
    probes = materialize(join_many_to_many(group_pairs, contacts, "circle"))
    matches = salted_lookup_join(
        probes, contacts.toDF("rival", "prolific"), ["rival", "prolific"], "left_semi"
    )
    with_counts = salted_lookup_join(
        with_groups, matches.groupBy(join_keys).count(), join_keys, "left"
    )
    return with_counts.withColumn("shared", expr("shared + coalesce(count, 0)"))


def _count_group_candidates(contacts: DataFrame, follows: DataFrame) -> DataFrame:
    """Count each group's high-degree contacts that follow ``dst``, as ``(circle, dst, offered)``."""
    second_hops = follows.withColumnRenamed("src", "prolific")
    paths = join_many_to_many(contacts.drop("contacts"), second_hops, "prolific")
    return materialize(
        paths.groupBy("circle", "dst").agg(F.count("*").alias("offered"))
    )


def _select_top_candidates(
    members: DataFrame, group_candidates: DataFrame, follows: DataFrame, count: int
) -> DataFrame:
    """Return ``(src, dst)`` for enough top group candidates to give each member ``count`` new ones.

    Each member takes ``count``, plus one in case it is a candidate itself, plus one per followee.
    """
    order_by = [desc("offered"), "dst"]
    ranked = add_row_numbers_per_key(
        group_candidates, "circle", order_by, HotKeys.of(group_candidates, "circle")
    )
    hot_keys = HotKeys.of(follows, "src")
    member_follows = add_row_numbers_per_key(
        hot_keys.join(follows, members, "src"), "src", ["dst"], hot_keys
    )
    ranks = members.selectExpr("*", f"explode(sequence(1L, {count + 1})) AS place")
    ranks = materialize(
        ranks.union(member_follows.selectExpr("src", "circle", f"place + {count + 1}"))
    )
    selected = salted_lookup_join(ranks, ranked, ["circle", "place"])
    return selected.where("src != dst").select("src", "dst")


def _find_nearest_in_groups(
    groups: DataFrame, contacts: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return pairs that may rank through high-degree followers alone, with ``shared`` set to 0.

    For a given number of common followers, a smaller audience has a higher Jaccard similarity, so
    only the ``count`` smallest are needed, plus one in case an account is paired with itself.
    """
    has_enough_contacts = col("contacts") >= min_shared
    groups, group_contacts = (
        df.where(has_enough_contacts).drop("contacts") for df in (groups, contacts)
    )
    overlaps = join_many_to_many(
        group_contacts, group_contacts.withColumnRenamed("circle", "rival"), "prolific"
    )
    overlaps = (
        overlaps.groupBy("circle", "rival").count().where(col("count") >= min_shared)
    )
    other_members = groups.selectExpr(
        "circle AS rival", "id AS other", "size AS other_size"
    )
    order_by = ["other_size", "other"]
    smallest_members = top_per_group(other_members, ["rival"], order_by, count + 1)
    candidates = salted_lookup_join(materialize(overlaps), smallest_members, "rival")
    nearest = top_per_group(candidates, ["circle", "count"], order_by, count + 1)
    pairs = salted_lookup_join(groups, nearest, "circle").where("id != other")
    return pairs.selectExpr(
        "least(id, other) src",
        "greatest(id, other) dst",
        "size + other_size sizes",
        "0L shared",
    )
