"""Structured Streaming jobs: incremental, restartable ingest of the pitch feed."""
