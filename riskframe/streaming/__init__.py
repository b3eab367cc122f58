"""Structured Streaming jobs over broker messages, scoring requests, logs and decisions."""
