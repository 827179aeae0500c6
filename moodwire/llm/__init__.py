"""Operators that prepare a text corpus for training language models.

Each module defines one DataFrame operator, and ``queries`` applies them to a directory of tables.
The rest of the library does not depend on this package.
"""
