"""Idempotent table and topic sinks: retrying a failed write does not duplicate rows."""
