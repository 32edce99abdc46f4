"""Structured Streaming queries, sinks and state management."""
