"""Structured Streaming jobs that keep the sales, stock and derived tables current as rows arrive."""
