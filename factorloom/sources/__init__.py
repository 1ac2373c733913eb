"""Readers and writers: input tables, databases, CSV files and versioned output folders."""
