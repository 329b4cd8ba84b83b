"""Operators that prepare text for training language models. Nothing else in the library depends on them.

A corpus is a DataFrame with ``doc_id`` (bigint) and ``text`` (string). Each operator is a DataFrame transformation
in its own module; ``queries`` applies them to stored tables.
"""
