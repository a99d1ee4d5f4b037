"""Materialized views maintained with Structured Streaming."""
