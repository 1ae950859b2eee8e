"""Structured Streaming ingest of raw mail as it lands."""
