"""Structured Streaming jobs: restartable lake ingestion and per-claim summaries kept
current from the event stream."""
