"""Structured Streaming jobs that keep results current between weekly runs."""
