"""Models trained on graph structure, with features built by joins and fitted with Spark MLlib."""
