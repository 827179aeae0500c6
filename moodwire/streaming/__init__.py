"""Structured Streaming jobs.

Each job's ``start`` takes streaming DataFrames and returns the running query, and its ``read``
returns the output written so far. The named queries replay a stored capture through these jobs.
"""
