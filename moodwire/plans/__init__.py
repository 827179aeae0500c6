"""Batch jobs and reports.

Each module defines DataFrame transformations, followed by the named queries that run them on the
tables in a data directory.
"""
