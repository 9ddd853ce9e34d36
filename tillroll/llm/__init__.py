"""Operators for preparing text and vector corpora: deduplication, tokens, search, filters, shards."""
