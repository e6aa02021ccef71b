"""Structured Streaming ingest: landed topic records into persistent EAV tables."""
