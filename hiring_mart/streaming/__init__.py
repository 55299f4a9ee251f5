"""Structured Streaming jobs over the landing lines."""
