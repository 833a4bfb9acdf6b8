"""Operators for preparing language-model training data: mixing, filtering, scoring, sharding,
de-duplication, token accounting and packing of document tables."""
