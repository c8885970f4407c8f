"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface (DataFrames in,
DataFrames out) and a ``run_...(spark, root)`` query that applies it to a whole
dataset folder. Nothing else in the library imports this package.
"""
