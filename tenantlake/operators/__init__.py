"""Operators: DataFrame-in, DataFrame-out jobs over landing files, records, tables and loads."""
