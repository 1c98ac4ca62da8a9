"""Structured Streaming jobs over published daily counts."""
