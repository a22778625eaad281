"""Readers and writers: the table store, CSV files, uploads, databases and scratch space."""
