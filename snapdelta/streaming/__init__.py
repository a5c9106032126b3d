"""Structured Streaming jobs that keep the stores current as files land."""
