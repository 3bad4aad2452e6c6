"""Query plan utilities for the operators: reliable checkpoints, salted joins, numbering, loops."""
