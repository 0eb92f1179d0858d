"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on any DataFrame with the named
columns; :mod:`carelake.llm.jobs` applies them to a folder of corpus tables.
"""
