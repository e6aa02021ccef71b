"""Readers for the landed inputs: topic records, property bags, posts, files."""
