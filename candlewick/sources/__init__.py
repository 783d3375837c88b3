"""Readers: stored tables, the poller's snapshot folder and vendor payloads."""
