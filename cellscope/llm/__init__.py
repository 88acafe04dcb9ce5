"""Operators that prepare text corpora for language-model training.

Each operator takes and returns DataFrames.  The rest of the library does
not import this subpackage.
"""
