"""Structured Streaming jobs that incrementally update stored tables.

Late data is never dropped, so there are no watermarks. Each job's table equals the batch result over
all input so far, regardless of arrival order, micro-batch boundaries and restarts.
"""
