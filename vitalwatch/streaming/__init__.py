"""Structured Streaming jobs over arriving readings and messages."""
