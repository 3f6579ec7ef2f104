"""Structured Streaming jobs: landing the feeds, and continuous joins, counts,
deduplication, alerts and per-device state on landed streams."""
