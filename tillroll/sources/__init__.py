"""Readers and writers for input tables, raw receipt exports and prediction files."""
