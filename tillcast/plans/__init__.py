"""Batch jobs that combine operators with reads, checks and writes, and are safe to rerun."""
