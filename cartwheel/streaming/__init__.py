"""Structured Streaming jobs over the landed transaction feed, and change tracking."""
