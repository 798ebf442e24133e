"""Corpus preparation for training language models: deduplication, filtering, mixing, tokenizing, search."""
