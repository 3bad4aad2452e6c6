"""Common-neighbour jobs: triangles, overlap, 3-cycles, recommendations and account similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from graphweft.jobs.sql import GRAPH_CTES
from graphweft.operators.patterns import Edge, Pattern, find_matches
from graphweft.operators.similarity import (
    recommend_follows,
    find_similar_audiences,
    find_similar_followees,
)
from graphweft.operators.triangles import UndirectedGraph
from graphweft.plans.skew import salted_lookup_join
from graphweft.sources.tables import read_graph, read_table

_WITH_TRIANGLES = f"""{GRAPH_CTES},
sizes AS (SELECT src AS id, count(*) AS neighbours FROM adjacent GROUP BY src),
rising AS (FROM adjacent WHERE src < dst),
triangles AS (
    SELECT l.src AS x, l.dst AS y, r.dst AS z FROM rising l JOIN rising r ON l.dst = r.src
    SEMI JOIN rising c ON c.src = l.src AND c.dst = r.dst)
"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's triangle count and local clustering coefficient."""
    graph = read_graph(spark, data_dir)
    return UndirectedGraph(graph.edges).clustering(graph.ids)


TRIANGLE_COUNTS_SQL = f"""{_WITH_TRIANGLES},
corners AS (
    SELECT id, count(*) AS n FROM (SELECT unnest([x, y, z]) AS id FROM triangles) GROUP BY id)
SELECT id, coalesce(neighbours, 0) AS neighbours, coalesce(n, 0) AS triangles,
       coalesce(2 * n / (neighbours * (neighbours - 1)), 0) AS clustering
FROM vertices LEFT JOIN sizes USING (id) LEFT JOIN corners USING (id)
"""


def tie_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score undirected edges by neighbourhood overlap to distinguish strong ties from bridges."""
    return UndirectedGraph(read_table(spark, data_dir, "follow_edges")).overlap()


TIE_OVERLAP_SQL = f"""{_WITH_TRIANGLES},
sides AS (
    SELECT unnest([x, x, y]) AS src, unnest([y, z, z]) AS dst, unnest([z, y, x]) AS id
    FROM triangles),
shared AS (
    SELECT src AS a, dst AS b, count(id) AS common,
           coalesce(sum(1 / ln(neighbours)), 0) AS adamic_adar
    FROM rising LEFT JOIN (sides JOIN sizes USING (id)) USING (src, dst) GROUP BY src, dst)
SELECT a, b, common,
       coalesce(common / nullif(l.neighbours + r.neighbours - 2 - common, 0), 0) AS overlap,
       adamic_adar
FROM shared JOIN sizes l ON l.id = a JOIN sizes r ON r.id = b
"""


def follow_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directed 3-cycles in the follower graph, which can indicate link farming."""
    return UndirectedGraph(read_table(spark, data_dir, "follow_edges")).rings()


FOLLOW_RINGS_SQL = f"""{GRAPH_CTES},
marked AS (
    SELECT l.*, (back.src IS NOT NULL)::INT AS returned
    FROM links l LEFT JOIN links back ON back.src = l.dst AND back.dst = l.src)
SELECT x.src AS a, y.src AS b, z.src AS c, x.returned + y.returned + z.returned AS returned
FROM marked x JOIN marked y ON x.dst = y.src JOIN marked z ON y.dst = z.src AND z.dst = x.src
WHERE x.src < x.dst AND z.dst < z.src
"""


def follow_recommendations(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Recommend accounts to follow, ranked by how many of an account's followees follow them."""
    return recommend_follows(read_table(spark, data_dir, "follow_edges"), count)


FOLLOW_RECOMMENDATIONS_SQL = f"""{GRAPH_CTES},
chains AS (
    SELECT l.src, r.dst, count(*) AS via FROM links l JOIN links r ON l.dst = r.src
    WHERE l.src <> r.dst GROUP BY ALL),
candidates AS (FROM chains ANTI JOIN links USING (src, dst))
SELECT c.src AS id, row_number() OVER (PARTITION BY c.src ORDER BY via DESC, c.dst)::INT AS place,
       c.dst AS candidate, via, back.src IS NOT NULL AS follows_you
FROM candidates c LEFT JOIN links back ON back.src = c.dst AND back.dst = c.src QUALIFY place <= 5
"""


def co_followed_accounts(
    spark: SparkSession, data_dir: str, *, count: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return each account's most similar accounts by Jaccard similarity of their follower sets."""
    return find_similar_audiences(
        read_table(spark, data_dir, "follow_edges"), count, min_shared
    )


CO_FOLLOWED_ACCOUNTS_SQL = f"""{GRAPH_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY dst) AS size FROM links),
pairs AS (
    SELECT l.dst AS id, r.dst AS other_id, count(*) AS shared,
           count(*) / (l.size + r.size - count(*)) AS jaccard
    FROM sized l JOIN sized r ON l.src = r.src AND l.dst <> r.dst
    GROUP BY l.dst, r.dst, l.size, r.size HAVING shared >= 3)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, other_id)::INT AS place,
       other_id, shared, jaccard
FROM pairs QUALIFY place <= 5
"""


def approx_similar_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.7,
    min_followees: int = 5,
) -> DataFrame:
    """Find pairs of accounts with near-duplicate followee sets, a pattern typical of bot farms.

    Candidate pairs come from prefix filtering rather than hashing, so there are no false negatives.
    """
    return find_similar_followees(
        read_table(spark, data_dir, "follow_edges"), threshold, min_followees
    )


APPROX_SIMILAR_ACCOUNTS_SQL = f"""{GRAPH_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM links QUALIFY size >= 5)
SELECT l.src AS a, r.src AS b, count(*) AS shared,
       count(*) / (l.size + r.size - count(*)) AS jaccard
FROM sized l JOIN sized r ON l.dst = r.dst AND l.src < r.src
GROUP BY l.src, r.src, l.size, r.size HAVING 10 * shared >= 7 * (l.size + r.size - shared)
"""


def pattern_matches(
    spark: SparkSession, data_dir: str, *, label: str = "verified"
) -> DataFrame:
    """Find referred accounts that share a labelled followee with a referrer they do not follow.

    In each match, ``a`` referred ``b`` and both follow ``c``. See ``operators.patterns`` for
    general graph pattern matching.
    """
    pattern = Pattern(
        required=[
            Edge("a", "referral", "b"),
            Edge("a", "follow", "c"),
            Edge("b", "follow", "c"),
        ],
        absent=[Edge("b", "follow", "a")],
        where={"c": array_contains("node_labels", label)},
    )
    edges = {
        kind: read_table(spark, data_dir, f"{kind}_edges")
        for kind in ("referral", "follow")
    }
    nodes = read_table(spark, data_dir, "graph_nodes")
    names = nodes.where(pattern.where["c"]).selectExpr("id AS c", "name AS c_name")
    return salted_lookup_join(find_matches(pattern, edges, nodes), names, "c").select(
        "a", "b", "c", "c_name"
    )


PATTERN_MATCHES_SQL = f"""{GRAPH_CTES},
referred AS (SELECT DISTINCT src AS a, dst AS b FROM referral_edges WHERE src <> dst)
SELECT a, b, id AS c, name AS c_name
FROM referred ANTI JOIN links back ON back.src = b AND back.dst = a
JOIN links l ON l.src = a JOIN links r ON r.src = b AND r.dst = l.dst
JOIN graph_nodes ON id = l.dst WHERE list_contains(node_labels, 'verified')
"""
