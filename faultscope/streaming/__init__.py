"""Structured Streaming jobs: incremental summaries, periods and ingestion, restartable."""
