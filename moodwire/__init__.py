"""Keyword and sentiment analytics over short social posts, for Spark tables and streams."""
