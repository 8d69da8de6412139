"""Structured Streaming jobs: one per topic, all built from the batch operators."""
