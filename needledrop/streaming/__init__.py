"""Structured Streaming jobs that can restart without losing or double-counting records."""
