"""Operators that turn raw text into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns and ignore columns they don't use.
Nothing else in the library depends on this package.
"""
