"""Structured Streaming jobs over the landing table of API responses."""
