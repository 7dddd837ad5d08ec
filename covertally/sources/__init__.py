"""Readers and writers: the input tables, CSV forms and published tables."""
