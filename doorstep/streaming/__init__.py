"""Structured Streaming jobs that incrementally update output tables from checkout requests and events."""
