"""Structured Streaming jobs and the keyed document store they write into."""
