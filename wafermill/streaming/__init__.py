"""Structured Streaming jobs over landed loads."""
