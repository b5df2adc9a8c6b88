"""Runnable jobs: each takes a session and the folder holding the input tables.

Batch jobs return the DataFrame of their report; stream jobs run their
streaming queries to completion over the available input, keep their tables
and checkpoints under ``spark.checkpoint.dir``, and return the stored result.
"""
