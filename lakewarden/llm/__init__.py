"""Operators that prepare web-scale text for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""
