"""Graph algorithms implemented as DataFrame transformations.

The operators use three kinds of edge table. *Edges* are raw ``(src, dst)`` rows, including
duplicates and self-loops. *Links* are deduplicated directed edges without self-loops. *Ties* are
their undirected form, stored as ``(a, b)`` with ``a < b``.
"""
