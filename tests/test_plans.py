"""Tests for salting, row numbering, checkpointing and physical query plans."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from graphweft.jobs import degrees, followers, neighbours, nodes, paths, ranking, views
from graphweft.operators import shortest_paths, similarity
from graphweft.plans import checkpoints, skew
from graphweft.plans.iteration import any_row, upsert_state, pinned_edges
from graphweft.plans.ordering import add_row_numbers, add_row_numbers_per_key
from graphweft.plans.settings import HOT_FAN_OUT, HOT_KEY_ROWS, LOOP_ROWS_PER_TASK
from graphweft.plans.skew import (
    MAX_HOT_KEYS,
    HotKeys,
    join_many_to_many,
    salted_lookup_join,
    with_group_sums,
)
from graphweft.sources.tables import read_graph
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_id,
    collect_sorted_rows,
)
from tests.support.networks import LONG_MIN
from tests.support.settings import sql_settings

ROWS = 30_000
EDGE_SCAN = "FileScan parquet [src#"


@pytest.fixture
def many_tasks(spark):
    settings = {
        HOT_KEY_ROWS: "1000",
        HOT_FAN_OUT: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark, many_tasks):
    """Return a skewed edge DataFrame in which a third of the edges have source vertex 0."""
    return spark.range(0, ROWS, 1, 32).selectExpr(
        "if(id % 3 = 0, 0, id DIV 2) AS src", "id AS dst"
    )


def largest_partition_fraction(df):
    sizes = collect_by_id(df.groupBy(spark_partition_id()).count()).values()
    return max(sizes) / sum(sizes)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("on", ["src", ["src", "tag"]])
def test_salted_join_matches_unsalted_join(spark, skewed, on, how):
    fact_df = skewed.withColumn("tag", expr("if(dst % 7 = 0, NULL, 'x')"))
    lookup_df = spark.range(0, 999, 3).selectExpr(
        "id AS src", "'x' AS tag", "explode(array(1, 2)) AS n"
    )
    lookup_df = lookup_df.drop("tag") if on == "src" else lookup_df
    assert_same_rows(
        salted_lookup_join(fact_df, lookup_df, on, how),
        collect_sorted_rows(fact_df.join(lookup_df, on, how)),
    )


@pytest.mark.parametrize("columns", [["src", "dst"], ["src"]])
def test_salting_distributes_hot_key_including_duplicate_rows(skewed, columns):
    fact_df = skewed.select(columns)
    lookup_df = skewed.groupBy("src").count()
    assert largest_partition_fraction(fact_df.join(lookup_df, "src")) > 0.33
    assert (
        largest_partition_fraction(salted_lookup_join(fact_df, lookup_df, "src")) < 0.1
    )


def test_join_is_correct_when_hot_keys_exceed_limit(spark):
    num_keys = MAX_HOT_KEYS + 500
    fact_df = spark.range(3 * num_keys).selectExpr(
        f"id % {num_keys} + {LONG_MIN}L AS key"
    )
    hot_keys = HotKeys.of(fact_df, "key", limit=2)
    assert len(hot_keys.shards) == MAX_HOT_KEYS and LONG_MIN in hot_keys.shards
    assert hot_keys.join(fact_df, fact_df.distinct(), "key").count() == 3 * num_keys


def test_many_to_many_join_salts_hot_key_on_both_sides(spark, many_tasks):
    left, right = (
        spark.range(900).selectExpr("if(id < 600, 0, id) key", f"id {alias}")
        for alias in "ab"
    )
    joined = join_many_to_many(left, right, "key")
    assert joined.count() == joined.distinct().count() == 600 * 600 + 300
    assert largest_partition_fraction(joined) < 0.1


def test_global_row_numbering_is_distributed_across_partitions(skewed):
    numbered = add_row_numbers(skewed, [desc("dst")])
    assert numbered.where(f"place + dst = {ROWS}").count() == ROWS
    assert largest_partition_fraction(numbered) < 0.1


def test_hot_key_row_numbering_is_distributed_across_partitions(skewed):
    numbered = add_row_numbers_per_key(
        skewed, "src", ["dst"], HotKeys.of(skewed, "src")
    )
    expected_df = skewed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY src ORDER BY dst)",
        "count(*) OVER (PARTITION BY src)",
    )
    assert_same_rows(numbered, collect_sorted_rows(expected_df))
    assert largest_partition_fraction(numbered) < 0.1


def test_pinned_edges_are_balanced_and_not_reshuffled(spark, skewed, plan_of):
    with pinned_edges(skewed, load=100) as pinned:
        num_partitions = pinned.edges.rdd.getNumPartitions()
        assert largest_partition_fraction(pinned.edges) < 1.6 / num_partitions
        plan = plan_of(pinned.leaving(pinned.adopt(spark.range(10))))
    assert plan.count("Exchange hashpartitioning") == 1 and "InMemoryTableScan" in plan


def test_group_sums_match_window_sum_without_partition_skew(skewed):
    summed = with_group_sums(skewed, "src", "dst", total=col("dst"))
    assert_same_rows(
        summed,
        collect_sorted_rows(skewed.selectExpr("*", "sum(dst) OVER (PARTITION BY src)")),
    )
    assert largest_partition_fraction(summed) < 0.1


def test_loop_does_not_modify_caller_session(spark, skewed):
    conf_before, confs_during = spark.conf.getAll, []

    def step(state):
        confs_during.append(spark.conf.getAll)
        return state

    with pytest.raises(ZeroDivisionError), pinned_edges(skewed) as pinned:
        assert pinned.repeat(spark.range(3), step, 2).sparkSession is spark
        raise ZeroDivisionError
    assert [*confs_during, spark.conf.getAll] == [conf_before] * 3
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_loop_partition_count_scales_with_state_size(spark):
    def step(state):
        doubled = pinned.leaving(state).selectExpr(
            "dst id", "explode(array(2 * n, 2 * n + 1)) n"
        )
        return doubled.distinct()

    ring = spark.range(3).selectExpr("id AS src", "(id + 1) % 3 AS dst")
    with sql_settings(spark, {LOOP_ROWS_PER_TASK: "100"}), pinned_edges(ring) as pinned:
        initial_partitions = pinned.partitions
        state = pinned.repeat(spark.range(3).selectExpr("id", "0 AS n"), step, 9)
    assert (initial_partitions, state.rdd.getNumPartitions(), state.count()) == (
        2,
        16,
        3 * 2**9,
    )


def test_upsert_does_not_shuffle_existing_state(spark, skewed, plan_of):
    with pinned_edges(skewed) as pinned:
        state = checkpoints.checkpoint(
            pinned.adopt(spark.range(9)).groupBy("id").count()
        )
        updates = pinned.adopt(spark.range(5))
        merged = (
            upsert_state(state, updates, ["id"], count("*")).groupBy("id").sum("count")
        )
        assert plan_of(merged).count("Exchange") == 1
        assert collect_by_id(merged) == {
            vertex: 1 + (vertex < 5) for vertex in range(9)
        }


def test_route_lookup_reuses_edge_layout_and_keeps_arrays_out_of_state(
    spark, untidy, monkeypatch
):
    original_relax = shortest_paths.relax
    relax_calls = []

    def relax_spy(pinned, start, *args, **kwargs):
        relax_calls.append((pinned, start.schema.simpleString()))
        return original_relax(pinned, start, *args, **kwargs)

    monkeypatch.setattr(shortest_paths, "relax", relax_spy)
    monkeypatch.setattr(shortest_paths, "_SOURCES_PER_SEARCH", 2)
    assert_matches_sql(
        paths.route_lookup(spark, untidy.dir), paths.route_lookup, untidy
    )
    assert (
        len(relax_calls) == 2
        and len(set(relax_calls)) == 1
        and "array" not in relax_calls[0][1]
    )


def test_loop_recovers_from_lost_cached_blocks_and_shuffle_output(spark):
    spark_env = spark.sparkContext._jsc.sc().env()

    def drop_blocks_and_check_unfinished(state):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return state.first().id < 9

    with pinned_edges(
        spark.range(20).selectExpr("id AS src", "id + 1 AS dst")
    ) as pinned:
        result = pinned.iterate(
            spark.range(1),
            lambda state: pinned.leaving(state).selectExpr("dst AS id").distinct(),
            unfinished=drop_blocks_and_check_unfinished,
            stride=3,
        )
    assert (collect_sorted_rows(result.state), result.steps) == ([(9,)], 9)


def test_long_loop_with_self_join_does_not_stall(spark):
    def step(state):
        messages = state.selectExpr("-id AS id", "n + 1 AS message")
        return state.join(messages, "id").selectExpr("id", "message AS n")

    with pinned_edges(spark.range(1).selectExpr("id AS src", "id AS dst")) as pinned:
        initial_state = spark.range(1).selectExpr("id", "0 AS n")
        result = pinned.iterate(
            initial_state, step, unfinished=any_row("n < 32"), joins_itself=True
        )
    assert collect_sorted_rows(result.state) == [(0, 32)]


def test_unfold_emits_each_row_once_without_partition_growth(spark):
    partition_counts = []

    def step(state):
        partition_counts.append(state.rdd.getNumPartitions())
        return pinned.leaving(state).selectExpr("dst AS id").distinct()

    with pinned_edges(
        spark.range(22).selectExpr("id AS src", "id + 1 AS dst")
    ) as pinned:
        reached = pinned.unfold(spark.range(1), step, emitted="id IS NOT NULL")
    assert_same_rows(reached, [(vertex,) for vertex in range(23)])
    assert max(partition_counts[10:]) <= max(partition_counts[:10])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    checkpoints.get_shared_dir(spark)
    (tmp_path / "not ours").touch()
    with sql_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with sql_settings(spark, {checkpoints.CHECKPOINT_DIR: str(tmp_path)}):
            with checkpoints.scratch_scope(spark):
                assert checkpoints.materialize(spark.range(3)).count() == 3
                assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["not ours"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=checkpoints.CHECKPOINT_DIR):
        checkpoints.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_filters_and_projections_are_pushed_down(spark, small, plan_of):
    assert "GreaterThan(weight,5)" in plan_of(views.filter_triplets(spark, small.dir))
    assert "ReadSchema: struct<dst:bigint>" in plan_of(
        degrees.in_degrees(spark, small.dir)
    )
    assert "about" not in plan_of(nodes.nodes_by_label(spark, small.dir))
    assert plan_of(degrees.degrees(spark, small.dir)).count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
def test_edge_predicate_is_pushed_down_through_salted_join(spark, untidy, plan_of):
    graph = read_graph(spark, untidy.dir)
    filtered = graph.filter_triplets("edge.weight > 5", col("src.age") > 30)
    assert graph.hubs and "GreaterThan(weight,5)" in plan_of(filtered)
    assert_same_rows(
        filtered,
        collect_sorted_rows(graph.triplets().where("edge.weight > 5 AND src.age > 30")),
    )


@pytest.mark.usefixtures("as_if_large")
def test_vertex_filter_scans_edges_only_if_edge_only_vertices_can_match(
    spark, untidy, plan_of
):
    assert plan_of(views.filter_vertices(spark, untidy.dir)).count(EDGE_SCAN) == 0
    assert plan_of(views.subgraph(spark, untidy.dir)).count(EDGE_SCAN) == 1
    null_age_vertices = collect_by_id(
        views.filter_vertices(spark, untidy.dir, condition="age IS NULL")
    )
    assert (
        set(null_age_vertices)
        > untidy.ids - {row[0] for row in untidy.rows("people")}
        > set()
    )


def test_pagerank_report_scans_edges_twice(spark, network_of):
    network = network_of(follow_edges=[(1, 2, 1), (2, 3, 1)])
    status_store = spark._jsparkSession.sharedState().statusStore()
    ranking.pagerank_report(spark, network.dir)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList().takeRight(100)
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    assert sum(plan.count(f"{network.dir}/follow_edges") for plan in plans) == 2


@pytest.fixture(
    params=[neighbours.follow_recommendations, neighbours.co_followed_accounts]
)
def prolific_in(request, spark, monkeypatch, as_if_large):
    """Provide a function that verifies a similarity job and returns the hubs it did not expand."""
    original_circles = similarity._circles
    captured_dfs = []
    monkeypatch.setattr(
        similarity,
        "_circles",
        lambda df: captured_dfs.append(df) or original_circles(df),
    )

    def run(network):
        assert_matches_sql(request.param(spark, network.dir), request.param, network)
        return {row.prolific for row in captured_dfs[0].collect()}

    return run


def test_similarity_hub_count_can_exceed_hot_key_limit(
    untidy, monkeypatch, prolific_in
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert prolific_in(untidy) == {2, 4, 6, 8}


def test_medium_degree_accounts_do_not_split_hub_neighbour_group(
    network_of, prolific_in
):
    rng = random.Random(1)
    neighbour_ids = range(100, 400)
    pairs = [(0, neighbour) for neighbour in neighbour_ids]
    pairs += [
        (account, neighbour)
        for account in range(1, 60)
        for neighbour in rng.sample(neighbour_ids, 15)
    ]
    mutual_edges = [
        (*endpoints, 1) for pair in pairs for endpoints in (pair, pair[::-1])
    ]
    assert prolific_in(network_of(follow_edges=mutual_edges)) == {0}


def test_aggregate_messages_skips_join_for_unused_endpoint(spark, small, plan_of):
    graph = read_graph(spark, small.dir)
    ages = graph.aggregate_messages(F.max("msg"), to_dst=col("src.age"), ends=["src"])
    assert plan_of(ages).count("Join") == 1


def test_oldest_follower_joins_names_after_aggregation(spark, small, plan_of):
    plan = plan_of(followers.oldest_follower(spark, small.dir))
    post_agg_plan, _, pre_agg_plan = plan.partition("partial_max(")
    per_edge_plan = pre_agg_plan.partition(EDGE_SCAN)[0]
    assert (
        "_src_name" in post_agg_plan
        and "_src_age" in per_edge_plan
        and "_src_name" not in per_edge_plan
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [followers.strongest_followers, neighbours.co_followed_accounts]
)
def test_top_k_limit_is_applied_before_shuffle(spark, untidy, plan_of, job):
    plan = plan_of(job(spark, untidy.dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
