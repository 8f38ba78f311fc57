"""Structured Streaming jobs: Silver upserts from feed streams and windowed daily counts."""
