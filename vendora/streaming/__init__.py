"""Structured Streaming jobs over landing deliveries."""
