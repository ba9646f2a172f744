"""Continuous loads and the arrivals monitor, on Structured Streaming."""
