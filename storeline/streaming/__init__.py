"""Structured Streaming forms of the store's continuous jobs."""
