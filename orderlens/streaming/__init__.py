"""Structured Streaming jobs: current orders, running category revenue and API payload ingest."""
