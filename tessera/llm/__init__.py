"""Operators that clean, deduplicate, mix and encode large text corpora.

Each module holds one operator over DataFrames and the job that applies it to a
folder of Parquet tables. Nothing outside this subpackage imports it.
"""
