"""Structured Streaming jobs that update tables as new rows arrive."""
