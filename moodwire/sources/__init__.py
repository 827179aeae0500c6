"""Data sources and sinks: tables, topics, CSV directories and persisted results."""
