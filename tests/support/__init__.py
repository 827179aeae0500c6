"""Test data builders and pure-Python reference implementations for verifying results."""
