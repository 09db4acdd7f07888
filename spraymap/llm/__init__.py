"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; :mod:`spraymap.llm.jobs` applies
them to the tables ``documents`` and ``pages``. Nothing else in the library
imports this subpackage.
"""
