"""Structured Streaming jobs that incrementally update lake tables as API responses arrive."""
