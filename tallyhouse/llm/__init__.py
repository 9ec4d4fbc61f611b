"""Operators for preparing text corpora: deduplication, filtering, mixing, sharding.

Each module holds one operator with its own general interface and, at its end,
the job that applies it to a folder of tables. Nothing outside this package
imports it.
"""
