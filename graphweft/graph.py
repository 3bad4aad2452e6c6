"""A directed property graph as a pair of DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, struct, when

from graphweft.operators import degrees, edges as edge_views, messages
from graphweft.operators.longest_paths import longest_paths
from graphweft.operators.messages import BOTH_ENDS
from graphweft.operators.pagerank import RESET_PROBABILITY, pagerank
from graphweft.operators.shortest_paths import find_shortest_routes
from graphweft.plans.checkpoints import materialize
from graphweft.plans.frames import get_referenced_columns, union_by_name
from graphweft.plans.iteration import IterationResult
from graphweft.plans.ordering import min_per_key
from graphweft.plans.skew import HotKeys


class Graph:
    """An immutable multigraph: ``vertices`` has an ``id``, ``edges`` has ``src`` and ``dst``.

    All other columns are properties. Parallel edges and self-loops are kept. Conditions and new
    values are Column expressions, and every method that returns a graph returns a new one.

    The constructor assumes that ids are unique 64-bit integers and that every endpoint is a
    vertex. Use ``from_tables`` to enforce these invariants.
    """

    def __init__(self, vertices: DataFrame, edges: DataFrame) -> None:
        _require_columns(vertices, "id")
        _require_columns(edges, "src", "dst")
        self.vertices = vertices
        self.edges = edges
        # The vertices, excluding placeholders whose properties are all null by construction.
        self._described = vertices

    @classmethod
    def from_tables(cls, vertices: DataFrame, edges: DataFrame) -> Graph:
        """Build a graph from raw vertex and edge tables.

        Vertices are deduplicated by id, keeping the smallest row (nulls last). Endpoints missing
        from ``vertices`` are added with null properties.
        """
        vertices = _cast_keys_to_long(vertices, "id")
        edges = _cast_keys_to_long(edges, "src", "dst")
        deduped = min_per_key(vertices, "id")
        known_ids = vertices.select("id")
        # Missing endpoints get literal nulls, so a null-rejecting filter prunes the edge scan.
        graph = cls(
            union_by_name(
                [deduped, edge_views.find_missing_endpoints(edges, known_ids)]
            ),
            edges,
        )
        graph._described = deduped
        graph.degree_table = degrees.degree_table(edges, known_ids)
        graph.ids = graph.degree_table.select("id")
        return graph

    @classmethod
    def from_edges(cls, edges: DataFrame, **defaults: object) -> Graph:
        """Build a graph from edges, making each endpoint a vertex with properties ``defaults``."""
        edges = _cast_keys_to_long(edges, "src", "dst")
        default_cols = {name: lit(value) for name, value in defaults.items()}
        graph = cls(edge_views.get_endpoints(edges).withColumns(default_cols), edges)
        graph.degree_table = degrees.degree_table(edges)
        return graph

    @cached_property
    def ids(self) -> DataFrame:
        """The vertex ids, without properties."""
        return self.vertices.select("id")

    @cached_property
    def degree_table(self) -> DataFrame:
        """``(id, in_degree, out_degree)`` for every vertex, including zero degrees."""
        return degrees.degree_table(self.edges, self.ids)

    @cached_property
    def hubs(self) -> HotKeys:
        """Hot keys: vertices with too many edges for one task. Used to salt endpoint joins."""
        return HotKeys.of(self.edges, "src", "dst")

    def persist(self) -> Graph:
        """Cache the vertices and edges for reuse across queries."""
        return self._sharing_hubs(Graph(self.vertices.persist(), self.edges.persist()))

    def unpersist(self) -> None:
        """Remove the vertices and edges from the cache."""
        self.vertices.unpersist()
        self.edges.unpersist()

    def triplets(self, ends: Sequence[str] = BOTH_ENDS) -> DataFrame:
        """Return ``src``, ``edge`` and ``dst`` structs, joining properties only for ``ends``."""
        return messages.triplets(self._described, self.edges, self.hubs, ends)

    def filter_vertices(self, condition: Column | str) -> DataFrame:
        """Return a DataFrame of the vertices that satisfy ``condition``."""
        return self.vertices.where(condition)

    def filter_edges(self, condition: Column | str) -> DataFrame:
        """Return a DataFrame of the edges that satisfy ``condition``."""
        return self.edges.where(condition)

    def filter_triplets(self, *conditions: Column | str) -> DataFrame:
        """Return a DataFrame of the triplets that satisfy all ``conditions``.

        A condition that references only ``edge`` is pushed down to the edge scan, before hot keys
        are salted. Pass it separately rather than combined with a condition on an endpoint.
        """
        all_triplets = self.triplets()
        edges = self.triplets(ends=[])
        endpoint_conditions = []
        for condition in conditions:
            if get_referenced_columns(all_triplets, condition) <= {"edge"}:
                edges = edges.where(condition)
            else:
                endpoint_conditions.append(condition)
        triplets = self._with_edges(edges.select("edge.*")).triplets()
        return reduce(DataFrame.where, endpoint_conditions, triplets)

    def subgraph(
        self, vertices: Column | str | None = None, edges: Column | str | None = None
    ) -> Graph:
        """Return the subgraph of matching vertices and the matching edges between them."""
        graph = self if edges is None else self._with_edges(self.filter_edges(edges))
        if vertices is None:
            return graph
        filtered_vertices = self.filter_vertices(vertices)
        induced_edges = graph.edges_between(filtered_vertices)
        return graph._with_vertices(filtered_vertices)._with_edges(induced_edges)

    def edges_between(self, vertices: DataFrame) -> DataFrame:
        """Return a DataFrame of the edges with both endpoints in ``vertices``."""
        induced = edge_views.join_endpoints(
            self.edges, vertices.select("id"), self.hubs, "left_semi"
        )
        return induced.select(*self.edges.columns)

    def reverse(self) -> Graph:
        """Return the graph with every edge reversed."""
        return self._with_edges(edge_views.reverse(self.edges))

    def map_vertices(self, **values: Column) -> Graph:
        """Add or recompute vertex properties, keeping the others."""
        _reject_key_assignment(values, "id")
        return self._with_vertices(self.vertices.withColumns(values))

    def project_vertices(self, *columns: str, **values: Column) -> Graph:
        """Project the vertex properties to the existing ``columns`` and the new ``values``."""
        mapped = self.map_vertices(**values).vertices
        return self._with_vertices(mapped.select("id", *columns, *values))

    def map_edges(self, **values: Column) -> Graph:
        """Add, recompute or cast edge properties."""
        _reject_key_assignment(values, "src", "dst")
        return self._with_edges(self.edges.withColumns(values))

    def left_join(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the vertices as the struct ``other``, which is null if unmatched.

        The join key is ``id``. If ``df`` has several rows for an id, the smallest is used.
        """
        _require_columns(df, "id")
        deduped = min_per_key(df, "id")
        return self.vertices.join(
            deduped.select("id", struct("*").alias("other")), "id", "left"
        )

    def outer_join_vertices(self, df: DataFrame, /, **values: Column) -> Graph:
        """Add or recompute properties of every vertex from the columns of ``left_join``."""
        _reject_key_assignment(values, "id", "other")
        return self._with_vertices(self.left_join(df).withColumns(values).drop("other"))

    def join_vertices(self, df: DataFrame, /, **values: Column) -> Graph:
        """Update the properties of the vertices that have a match in ``df``.

        Unmatched vertices keep their values, so an update cannot add a property or change its type.
        """
        _reject_key_assignment(values, "id", "other")
        joined = self.left_join(df)
        old_types = dict(self.vertices.dtypes)
        new_types = dict(joined.withColumns(values).dtypes)
        for name in values:
            if old_types.get(name) != new_types[name]:
                raise TypeError(
                    f"{name} is {old_types.get(name, 'no property')}, not {new_types[name]}"
                )
        is_matched = col("other").isNotNull()
        updates = {
            name: when(is_matched, values[name]).otherwise(col(name)) for name in values
        }
        return self._with_vertices(joined.withColumns(updates).drop("other"))

    def in_degrees(self) -> DataFrame:
        """Return ``(id, in_degree)`` for vertices with at least one incoming edge."""
        return self.edges.groupBy(col("dst").alias("id")).agg(
            count("*").alias("in_degree")
        )

    def out_degrees(self) -> DataFrame:
        """Return ``(id, out_degree)`` for vertices with at least one outgoing edge."""
        return self.edges.groupBy(col("src").alias("id")).agg(
            count("*").alias("out_degree")
        )

    def degrees(self) -> DataFrame:
        """Return ``(id, degree)`` for vertices with at least one edge. A self-loop counts twice."""
        return degrees.degree_table(self.edges).selectExpr(
            "id", "in_degree + out_degree AS degree"
        )

    def max_degrees(self) -> DataFrame:
        """Return the highest-degree vertex for each of ``in``, ``out`` and ``total``."""
        return degrees.get_max_degrees(degrees.degree_table(self.edges))

    def with_degrees(self) -> Graph:
        """Add ``in_degree`` and ``out_degree`` properties to every vertex, defaulting to 0."""
        properties = self._described.drop("in_degree", "out_degree")
        joined = self.degree_table.join(properties, "id", "left")
        return self._with_vertices(
            joined.select(*properties.columns, "in_degree", "out_degree")
        )

    def aggregate_messages(
        self,
        *aggregates: Column,
        to_dst: Column | None = None,
        to_src: Column | None = None,
        by: Sequence[Column | str] = (),
        ends: Sequence[str] = BOTH_ENDS,
    ) -> DataFrame:
        """Send messages along the edges and aggregate the ``msg`` column per recipient.

        ``to_dst`` and ``to_src`` are expressions over a triplet. Null messages are not sent, and
        vertices that receive no message are omitted. ``by`` adds extra grouping columns.
        """
        messages_df = messages.generate_messages(self.triplets(ends), to_dst, to_src)
        return messages_df.groupBy("id", *by).agg(*aggregates)

    def best_follower(self, by: str) -> DataFrame:
        """Return ``(id, follower, edges)`` with each vertex's top in-neighbour by property ``by``.

        ``follower`` is a struct and ``edges`` is the number of incoming edges. Nulls rank last,
        and ties are broken by the smallest id.
        """
        # Bitwise NOT reverses the sort order of ids without overflowing.
        sort_keys = col(f"src.{by}").alias("value"), bitwise_not("src.id").alias("tie")
        top_followers = self.aggregate_messages(
            bitwise_not(F.max("msg")["tie"]).alias("winner"),
            count("*").alias("edges"),
            to_dst=struct(*sort_keys),
            ends=["src"],
        )
        # Join the remaining properties for the top followers only.
        top_edges = top_followers.selectExpr("winner AS src", "id AS dst", "edges")
        triplets = self._with_edges(top_edges).triplets(ends=["src"])
        return triplets.selectExpr("dst.id", "src AS follower", "edge.edges")

    def pregel(self, **kwargs) -> IterationResult:
        """Run ``operators.messages.pregel`` with the vertex properties as the initial state."""
        return messages.pregel(self.vertices, self.edges, **kwargs)

    def pagerank(
        self,
        tolerance: float,
        reset: float = RESET_PROBABILITY,
        weight: Column | None = None,
    ) -> DataFrame:
        """Return ``(id, rank)`` for every vertex; see ``operators.pagerank``."""
        return pagerank(
            materialize(self.degree_table), self.edges, tolerance, reset, weight
        )

    def shortest_paths(self, source: int, cost: Column) -> DataFrame:
        """Return ``(id, distance, route)`` for every vertex; see ``operators.shortest_paths``."""
        return find_shortest_routes(self.ids, self.edges, source, cost)

    def shortest_path(self, source: int, target: int, cost: Column) -> DataFrame:
        """Return the ``shortest_paths`` row for ``target`` without building the other routes."""
        return find_shortest_routes(self.ids, self.edges, source, cost, target)

    def longest_paths(self, cost: Column, allow_cycles: bool = False) -> DataFrame:
        """Return ``(id, length, origin, cyclic)`` per vertex; see ``operators.longest_paths``."""
        paths = longest_paths(
            self.edges, {"length": cost}, self.ids, allow_cycles=allow_cycles
        )
        return paths.withColumnRenamed("length_origin", "origin")

    def _with_vertices(self, vertices: DataFrame) -> Graph:
        return self._sharing_hubs(Graph(vertices, self.edges))

    def _with_edges(self, edges: DataFrame) -> Graph:
        graph = Graph(self.vertices, edges)
        graph._described = self._described
        return self._sharing_hubs(graph)

    def _sharing_hubs(self, derived: Graph) -> Graph:
        if "hubs" in vars(self):
            derived.hubs = self.hubs
        return derived


def _require_columns(df: DataFrame, *names: str) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"columns {missing} are missing from {df.columns}")


def _cast_keys_to_long(df: DataFrame, *keys: str) -> DataFrame:
    _require_columns(df, *keys)
    return df.withColumns({key: col(key).cast("long") for key in keys})


def _reject_key_assignment(values: Mapping[str, Column], *keys: str) -> None:
    if conflicts := [name for name in values if name.lower() in keys]:
        raise ValueError(f"{conflicts} cannot be assigned")
