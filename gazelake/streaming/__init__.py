"""Structured Streaming jobs that incrementally update tables as recordings arrive."""
