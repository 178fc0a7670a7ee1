"""Structured Streaming jobs: continuous ingest, window reports and running counts."""
