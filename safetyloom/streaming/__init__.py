"""Structured Streaming jobs: bronze ingest, silver events, gold aggregates, vendor feeds, operating hours."""
