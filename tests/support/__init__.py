"""Test data, plain-Python reference implementations of the jobs, and row comparison helpers."""
