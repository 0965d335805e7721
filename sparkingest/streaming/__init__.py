"""Structured Streaming loads and stateful aggregations with checkpoints."""
