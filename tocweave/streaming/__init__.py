"""Structured Streaming jobs over the staging area and the fetch log."""
