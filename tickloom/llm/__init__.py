"""Preparation of text for training language models: quality, duplicates, leaks, tokens, archives."""
