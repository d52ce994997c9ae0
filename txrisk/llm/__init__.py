"""Preparing text corpora for model training: deduplication, filters, search, mixing, tokens."""
