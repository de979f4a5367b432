"""Structured Streaming jobs: device-event ingest and forwarding, and live monitors."""
