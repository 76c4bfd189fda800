"""Structured Streaming jobs: landing arrivals, the ingestion queue and price corrections."""
