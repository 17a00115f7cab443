"""Structured Streaming: file sources, the query runner for incremental tables, and the live view."""
