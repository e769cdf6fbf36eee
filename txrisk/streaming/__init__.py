"""Structured Streaming jobs over the transactions topic."""
