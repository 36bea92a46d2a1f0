"""Structured Streaming jobs: item landing, current items and daily weather."""
