"""Structured Streaming jobs that ingest flows from landing directories."""
