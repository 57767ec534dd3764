"""Materialized views updated incrementally by Structured Streaming as files arrive."""
