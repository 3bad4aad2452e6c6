"""Tests that compare pattern matching with brute-force enumeration of variable bindings."""

from itertools import permutations

import pytest

from graphweft.operators.patterns import Edge, Pattern, find_matches
from graphweft.sources.tables import read_table
from tests.support.compare import assert_same_rows

EDGE_TYPES = ("follow", "referral")

PATTERNS = {
    "two edges between one pair": Pattern(
        [Edge("x", "referral", "y"), Edge("y", "follow", "x")]
    ),
    "open square": Pattern(
        required=[Edge(src, "follow", dst) for src, dst in ("ab", "cb", "cd", "ad")],
        absent=[Edge("a", "follow", "c"), Edge("b", "referral", "d")],
        where={"a": "id > 2", "d": "age IS NOT NULL"},
    ),
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", PATTERNS)
def test_find_matches_agrees_with_brute_force(spark, untidy, name):
    pattern = PATTERNS[name]
    edge_filter = "least(src, dst) > 0 AND greatest(src, dst) < 16"
    edges = {
        edge_type: read_table(spark, untidy.dir, f"{edge_type}_edges").where(
            edge_filter
        )
        for edge_type in EDGE_TYPES
    }
    pairs = {
        edge_type: {row[:2] for row in untidy.rows(f"{edge_type}_edges")}
        for edge_type in EDGE_TYPES
    }
    allowed_ids = {
        variable: {row[0] for row in untidy.rows(f"graph_nodes WHERE {condition}")}
        for variable, condition in pattern.where.items()
    }
    variables = pattern.variables()

    def is_match(ids):
        binding = dict(zip(variables, ids))
        return (
            all(
                (binding[src], binding[dst]) in pairs[edge_type]
                for src, edge_type, dst in pattern.required
            )
            and not any(
                (binding[src], binding[dst]) in pairs[edge_type]
                for src, edge_type, dst in pattern.absent
            )
            and all(
                binding[variable] in allowed_ids[variable] for variable in allowed_ids
            )
        )

    expected = list(filter(is_match, permutations(range(1, 16), len(variables))))
    assert expected
    nodes = read_table(spark, untidy.dir, "graph_nodes")
    assert_same_rows(find_matches(pattern, edges, nodes), expected)


@pytest.mark.parametrize("ends", [[], ["aa"], ["ab", "cd"]])
def test_rejects_empty_self_loop_and_disconnected_patterns(ends):
    with pytest.raises(ValueError):
        Pattern([Edge(src, "follow", dst) for src, dst in ends]).variables()
