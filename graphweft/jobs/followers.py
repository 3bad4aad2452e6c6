"""Jobs that analyze each account's followers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    percentile,
    sort_array,
    struct,
    when,
)

from graphweft.functions.people import (
    age_decade,
    format_oldest_follower_line,
    valid_age_or_null,
)
from graphweft.graph import Graph
from graphweft.jobs.sql import GRAPH_CTES
from graphweft.operators.degrees import count_relations
from graphweft.operators.edges import links, ties, drop_self_loops
from graphweft.plans.ordering import add_row_numbers_per_key, top_per_group, top_rows
from graphweft.plans.skew import HotKeys
from graphweft.sources.nodes import select_nodes_by_label
from graphweft.sources.output import OutputWriter
from graphweft.sources.tables import (
    read_graph,
    read_profiles,
    read_table,
    with_profiles,
)

UNKNOWN_BAND = -1


def follower_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each account's degrees and a sentence that names its oldest follower.

    Writes the accounts with their degrees to the ``users`` table, the full result to the
    ``report`` table and the sentences to text files under ``sentences``.
    """
    graph = read_graph(spark, data_dir)
    line = format_oldest_follower_line(
        col("name"), col("follower.name"), col("follower").isNotNull()
    )
    with OutputWriter(spark, output_dir) as writer:
        users = writer.table("users", graph.with_degrees().vertices)
        oldest = Graph(users.select("id", "name", "age"), graph.edges).best_follower(
            "age"
        )
        joined = users.join(oldest, "id", "left").withColumn("line", line)
        report = writer.table(
            "report", joined.select(*users.columns, *_follower_columns(), "line")
        )
        writer.text("sentences", report.select("line"))
    return writer.read("report")


_OLDEST_SQL = """
oldest AS (
    SELECT dst AS id, src AS follower_id, src_name AS follower_name, src_age AS follower_age
    FROM triplets
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY src_age DESC NULLS LAST, src) = 1)
"""

FOLLOWER_REPORT_SQL = f"""{GRAPH_CTES}, {_OLDEST_SQL}
SELECT *, if(follower_id IS NULL,
             coalesce(name, 'null') || ' does not have any followers.',
             coalesce(follower_name, 'null') || ' is the oldest follower of '
                 || coalesce(name, 'null') || '.') AS line
FROM vertices JOIN degrees USING (id) LEFT JOIN oldest USING (id)
"""


def oldest_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the oldest follower of each account that has followers."""
    return (
        read_graph(spark, data_dir)
        .best_follower("age")
        .select("id", *_follower_columns())
    )


OLDEST_FOLLOWER_SQL = f"{GRAPH_CTES}, {_OLDEST_SQL} FROM oldest"


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ages of each account's followers and followees.

    Each edge sends each endpoint's age, if not null, to the other endpoint. ``older`` counts the
    ages greater than the recipient's.
    """

    def build_age_message(sender: str, recipient: str, side: str) -> Column:
        age = col(f"{sender}.age")
        is_older = (age > col(f"{recipient}.age")).alias("older")
        return when(age.isNotNull(), struct(lit(side).alias("side"), age, is_older))

    return read_graph(spark, data_dir).aggregate_messages(
        F.count("*").alias("messages"),
        F.min("msg.age").alias("min_age"),
        F.max("msg.age").alias("max_age"),
        avg("msg.age").alias("mean_age"),
        count_if("msg.older").alias("older"),
        to_dst=build_age_message("src", "dst", "followers"),
        to_src=build_age_message("dst", "src", "followees"),
        by=["msg.side"],
    )


AGGREGATE_MESSAGES_SQL = f"""{GRAPH_CTES},
sent AS (
    SELECT dst AS id, 'followers' AS side, src_age AS age, dst_age AS own FROM triplets
    UNION ALL SELECT src, 'followees', dst_age, src_age FROM triplets)
SELECT id, side, count(*) AS messages, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS mean_age, count(*) FILTER (age > own) AS older
FROM sent WHERE age IS NOT NULL GROUP BY id, side
"""


def most_followed(spark: SparkSession, data_dir: str, *, count: int = 100) -> DataFrame:
    """Return the top accounts by distinct followers, with their followee and mutual counts."""
    counts = count_relations(read_table(spark, data_dir, "follow_edges")).where(
        "followers > 0"
    )
    top_accounts = top_rows(counts, [desc("followers"), "id"], count)
    return with_profiles(top_accounts, data_dir).select(
        "place", "id", "name", "age", "followers", "followees", "mutuals"
    )


MOST_FOLLOWED_SQL = f"""{GRAPH_CTES},
leaders AS (
    SELECT dst AS id, count(*) AS followers FROM links
    GROUP BY dst ORDER BY followers DESC, id LIMIT 100)
SELECT row_number() OVER (ORDER BY followers DESC, id)::INT AS place, id, name, age, followers,
       (SELECT count(*) FROM links WHERE src = id) AS followees,
       (SELECT count(*) FROM links l JOIN links r ON l.src = r.dst AND l.dst = r.src
        WHERE l.src = id) AS mutuals
FROM leaders JOIN vertices USING (id)
"""


def strongest_followers(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return each account's top followers, ranked by the total weight of their edges to it."""
    edges = drop_self_loops(read_table(spark, data_dir, "follow_edges")).where(
        "weight IS NOT NULL"
    )
    strengths = edges.groupBy("dst", "src").agg(F.sum("weight").alias("strength"))
    top_followers = top_per_group(strengths, ["dst"], [desc("strength"), "src"], count)
    names = read_profiles(spark, data_dir).selectExpr("id AS src", "name")
    with_names = HotKeys.of(edges, "src").join(top_followers, names, "src", "left")
    return with_names.selectExpr(
        "dst AS id", "place", "src AS follower_id", "name AS follower_name", "strength"
    )


STRONGEST_FOLLOWERS_SQL = f"""{GRAPH_CTES}
SELECT dst AS id, row_number() OVER (PARTITION BY dst ORDER BY sum(weight) DESC, src)::INT AS place,
       src AS follower_id, src_name AS follower_name, sum(weight)::BIGINT AS strength
FROM triplets WHERE src <> dst AND weight IS NOT NULL
GROUP BY dst, src, src_name QUALIFY place <= 3
"""


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that follow each other, with the total weight in each direction."""
    pairs = ties(
        read_table(spark, data_dir, "follow_edges"),
        expr("sum(weight) FILTER (WHERE src < dst) AS weight_ab"),
        expr("sum(weight) FILTER (WHERE src > dst) AS weight_ba"),
    )
    return pairs.where("ab AND ba").drop("ab", "ba")


MUTUAL_FOLLOWS_SQL = """
WITH pairs AS (SELECT src, dst, sum(weight)::BIGINT AS weight FROM follow_edges GROUP BY src, dst)
SELECT l.src AS a, l.dst AS b, l.weight AS weight_ab, r.weight AS weight_ba
FROM pairs l JOIN pairs r ON l.src = r.dst AND l.dst = r.src WHERE l.src < l.dst
"""


def age_band_flows(
    spark: SparkSession, data_dir: str, *, weight_above: int = 5
) -> DataFrame:
    """Aggregate follow edges by the ten-year age bands of their source and destination.

    Null or invalid ages are assigned to band -1. ``share`` is a band pair's fraction of all
    outgoing edges from its source band.
    """

    def age_band(endpoint: str) -> Column:
        decade = age_decade(valid_age_or_null(col(f"{endpoint}.age")))
        return coalesce(decade, lit(UNKNOWN_BAND)).alias(f"{endpoint}_band")

    triplets = read_graph(spark, data_dir).triplets()
    flows = triplets.groupBy(age_band("src"), age_band("dst")).agg(
        F.count("*").alias("edges"),
        count_if(col("edge.weight") > weight_above).alias("heavy_edges"),
        avg("edge.weight").alias("mean_weight"),
    )
    return flows.withColumn(
        "share", expr("edges / sum(edges) OVER (PARTITION BY src_band)")
    )


AGE_BAND_FLOWS_SQL = f"""{GRAPH_CTES},
flows AS (
    SELECT if(src_age BETWEEN 1 AND 120, src_age // 10 * 10, -1) AS src_band,
           if(dst_age BETWEEN 1 AND 120, dst_age // 10 * 10, -1) AS dst_band, count(*) AS edges,
           count(*) FILTER (weight > 5) AS heavy_edges, avg(weight) AS mean_weight
    FROM triplets GROUP BY ALL)
SELECT *, edges / sum(edges) OVER (PARTITION BY src_band) AS share FROM flows
"""


def audience_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts by sex and the median age of each account's followers labelled ``user``.

    Followers are pre-aggregated by age, so the exact median is computed from a small histogram.
    """
    edges = read_table(spark, data_dir, "follow_edges")
    nodes = read_table(spark, data_dir, "graph_nodes")
    users = select_nodes_by_label(
        nodes, "user", ["id", "age", "sex"]
    ).withColumnRenamed("id", "src")
    followers = HotKeys.of(edges, "src").join(links(edges), users, "src")
    age_histogram = followers.groupBy(col("dst").alias("id"), "age").agg(
        F.count("*").alias("members"),
        count_if(col("sex") == "F").alias("f"),
        count_if(col("sex") == "M").alias("m"),
    )
    return age_histogram.groupBy("id").agg(
        F.sum("members").alias("users"),
        F.sum("f").alias("female"),
        F.sum("m").alias("male"),
        expr("sum(members - f - m) AS other"),
        percentile("age", 0.5, col("members")).alias("median_age"),
    )


AUDIENCE_DEMOGRAPHICS_SQL = f"""{GRAPH_CTES}
SELECT dst AS id, count(*) AS users, count(*) FILTER (sex = 'F') AS female,
       count(*) FILTER (sex = 'M') AS male,
       count(*) FILTER (sex IS NULL OR sex NOT IN ('F', 'M')) AS other,
       median(age::DOUBLE) AS median_age
FROM links JOIN graph_nodes n ON n.id = src WHERE list_contains(node_labels, 'user') GROUP BY dst
"""


def follower_list_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    page_size: int = 1000,
) -> DataFrame:
    """Write each account's sorted, paginated follower list to the ``pages`` table.

    To handle skew, the followers of a very popular account are sorted and numbered across
    multiple tasks, and each row holds at most one page.
    """
    edges = read_table(spark, data_dir, "follow_edges")
    numbered = add_row_numbers_per_key(
        links(edges), "dst", ["src"], HotKeys.of(edges, "dst")
    )
    page = expr(f"int((place - 1) DIV {page_size} + 1) AS page")
    pages = numbered.groupBy(col("dst").alias("id"), page).agg(
        sort_array(collect_list("src")).alias("followers"),
        F.max("total").alias("total"),
    )
    return OutputWriter(spark, output_dir).table("pages", pages)


FOLLOWER_LIST_EXPORT_SQL = f"""{GRAPH_CTES},
paged AS (
    SELECT dst AS id, src, count(*) OVER (PARTITION BY dst) AS total,
           ((row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 + 1)::INT AS page
    FROM links)
SELECT id, page, list(src ORDER BY src) AS followers, total FROM paged GROUP BY id, page, total
"""


def _follower_columns() -> list[Column]:
    return [
        col(f"follower.{name}").alias(f"follower_{name}")
        for name in ("id", "name", "age")
    ]
