"""Structured Streaming jobs: continuous invoice ingest and the live sold-unit table."""
