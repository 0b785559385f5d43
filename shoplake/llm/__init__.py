"""Preparing text corpora for language-model training: secrets, duplicates, quality, contamination, tokens, shards, pages."""
