"""Structured Streaming jobs: delta files merged as they land, and failure alerts."""
