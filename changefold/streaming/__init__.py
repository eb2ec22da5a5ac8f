"""Structured Streaming consumers of the change feed. Late-arriving changes are never dropped."""
