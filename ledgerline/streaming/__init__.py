"""Structured Streaming forms of ingestion, core state and live monitors."""
