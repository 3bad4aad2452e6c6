"""Operators that turn a web crawl into training data for language models.

Row-level operators return their input with columns added. Existing columns with the same names
are replaced, all others pass through, duplicate rows are preserved and empty input gives empty
output. Unless an operator documents otherwise, null text is treated as an empty string.

Nothing else in the library depends on this package.
"""
