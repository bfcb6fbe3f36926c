"""Readers and writers for tables, documents and job state."""
