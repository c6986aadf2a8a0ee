"""Composite jobs: the weekly report, bulletin intake, invoice ingest and the review loop."""
