"""Incremental jobs on Structured Streaming: bronze ingestion and current-lot upserts."""
