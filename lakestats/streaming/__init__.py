"""Structured Streaming jobs over the result message topic."""
