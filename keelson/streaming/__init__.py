"""Structured Streaming jobs over the manifest feeds."""
