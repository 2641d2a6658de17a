"""Structured Streaming jobs over arrivals files as they land."""
