"""Structured Streaming jobs that incrementally update live tables without dropping late data."""
