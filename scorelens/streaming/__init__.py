"""Structured Streaming jobs: delivery ingest, score merge, snapshot upserts and running summaries."""
