"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames.  ``jobs``
applies the operators to whole tables.  Nothing outside this package uses it.
"""
