"""Operators that prepare text collections for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them
to a folder of Parquet tables.  Nothing else in the library imports this package.
"""
