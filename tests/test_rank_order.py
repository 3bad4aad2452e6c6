"""Tests for the sort order of PageRank output and the cost of sorting it."""

from graphweft.jobs import ranking


def test_tied_ranks_are_ordered_by_id_without_rounding_in_sort_key(
    spark, network_of, capsys
):
    star = network_of(follow_edges=[(follower, 9, 1) for follower in (4, 2, 3, 1)])
    ranks = ranking.pagerank_sorted(spark, star.dir)
    ranks.explain()
    (sort_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "Sort [" in line
    )
    assert "round(" not in sort_node
    assert ranks.columns == ["id", "rank"]
    assert [row.id for row in ranks.collect()] == [9, 1, 2, 3, 4]
