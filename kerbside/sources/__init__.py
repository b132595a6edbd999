"""Readers and writers for input tables, the data lake, uploaded files and databases."""
