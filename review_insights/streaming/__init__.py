"""Structured Streaming jobs over arriving review and raw-feed files."""
