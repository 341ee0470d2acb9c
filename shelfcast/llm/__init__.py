"""Operators that prepare text and embeddings for training language models.

Each module holds one operator and the query that applies it to a folder of
tables (``documents``, ``embeddings``, ``benchmark``, ``labels``). Operators
take and return DataFrames, read columns by name and ignore further columns.
Nothing else in the library imports this package.
"""
