"""Structured Streaming jobs that keep the store and the dashboard tables current."""
