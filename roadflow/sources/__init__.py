"""Readers and writers: input tables, CSV and JSON text, result folders and stored tables."""
