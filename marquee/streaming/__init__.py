"""Continuous ingest of dump files with Structured Streaming."""
