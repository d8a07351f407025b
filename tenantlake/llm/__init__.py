"""Preparing text corpora for training language models: duplicates, repeats, leaks, toxicity, secrets, tokens and packing."""
