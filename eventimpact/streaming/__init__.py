"""Structured Streaming jobs on the live traffic and weather feeds."""
