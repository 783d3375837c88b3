"""Structured Streaming jobs: live ingest and the four live analyses."""
