"""Property-graph analytics on Spark DataFrames."""

from graphweft.graph import Graph
from graphweft.session import build_session

__all__ = ["Graph", "build_session"]
