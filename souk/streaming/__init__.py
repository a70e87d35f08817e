"""Structured Streaming jobs over arriving store rows."""
