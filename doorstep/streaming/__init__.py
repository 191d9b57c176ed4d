"""Structured Streaming jobs that incrementally update persisted tables between daily runs."""
