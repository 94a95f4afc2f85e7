"""Operators that turn a text corpus into training data: filtering, deduplication, search, tokenization and packing.

Spark handles partitioning, shuffling and aggregation; each task processes texts in blocks of bounded size.
Unless documented otherwise, an operator returns one row per input row, treats null text as empty, preserves the
input columns, and overwrites any that share a name with an output column.
"""
