"""Readers and writers: declared table schemas, CSV exports, catalog tables."""
