"""Structured Streaming jobs over the rental table."""
