"""Incremental jobs on Structured Streaming: ingestion, drift and scoring."""
