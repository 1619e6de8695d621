"""Structured Streaming jobs that keep survey tables current as rows arrive."""
