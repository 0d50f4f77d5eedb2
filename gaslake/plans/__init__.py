"""Pipelines with side effects: loads into raw tables, mart publishing, refreshes."""
