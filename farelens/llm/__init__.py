"""Operators that turn raw web documents into training data for language models.

Each module holds one operator with its own interface and the query that
applies it to a whole stored table. ``rows`` has the few helpers they share.
"""
