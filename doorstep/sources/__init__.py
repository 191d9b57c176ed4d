"""Data sources and sinks: input tables, databases, scratch storage and persisted tables."""
