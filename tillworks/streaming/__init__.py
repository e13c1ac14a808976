"""Structured Streaming jobs that maintain tables incrementally, handling duplicates, corrections and late data."""
