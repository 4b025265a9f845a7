"""Structured Streaming forms of ingest, hourly preparation, dedupe and publication."""
