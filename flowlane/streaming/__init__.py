"""Structured Streaming jobs over arriving raw flow export files."""
