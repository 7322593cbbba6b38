"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

Each module holds one operator that takes DataFrames and parameters and returns a DataFrame,
and a job of (spark, data_dir) that applies it to a whole table.
"""
