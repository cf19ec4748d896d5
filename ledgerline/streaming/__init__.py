"""Structured Streaming jobs: dump files as they land, hourly inspection counts."""
