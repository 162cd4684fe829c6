"""Structured Streaming jobs that incrementally update a table as deliveries arrive."""
