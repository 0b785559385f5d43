"""Reusable DataFrame operators: dedup, banding, windows over time, top-k and keyed merges."""
