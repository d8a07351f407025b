"""Structured Streaming jobs over arriving landing files and load reports."""
