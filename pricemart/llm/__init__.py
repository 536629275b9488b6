"""Operators that prepare a text corpus for training language models.

The operators take DataFrames with ``doc_id`` and ``text`` columns. Extra columns do not affect them,
regardless of name. ``jobs`` applies each operator to the tables in a data directory. Nothing else in
the library depends on this package.
"""
