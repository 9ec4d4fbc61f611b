"""Runnable jobs: each takes ``(spark, root)`` where ``root`` holds the input tables.

These are the entry points a scheduler calls. Each reads the raw tables it
needs from ``root`` and returns the job's result as a DataFrame, so callers
can write, show or test it.
"""
