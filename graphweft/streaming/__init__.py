"""Structured Streaming jobs that incrementally update versioned tables from events and files.

Results are independent of arrival order and micro-batch boundaries. Jobs can be stopped and
restarted at any point with exactly-once semantics.
"""
