"""Operators for preparing language-model training text: deduplication, scoring, mixing, sharding and tokens."""
