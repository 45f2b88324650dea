"""Operators for preparing text corpora: mixing, packing, deduplication, search, scoring and sharding."""
