"""Structured Streaming ingest and live aggregates over the sheet tables."""
