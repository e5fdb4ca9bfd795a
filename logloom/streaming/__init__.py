"""Structured Streaming jobs: continuous ingest, live counts, stream sessions, counter upserts."""
