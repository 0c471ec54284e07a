"""Incremental (Structured Streaming) versions of the flow and series aggregations."""
