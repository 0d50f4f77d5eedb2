"""Readers of the feeds' source formats: delimited exports and the REST API."""
