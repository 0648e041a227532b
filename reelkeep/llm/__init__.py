"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns.
It ignores other columns regardless of name, treats null text as empty, processes text without
truncation, and returns an empty result for empty input.
"""
