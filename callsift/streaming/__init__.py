"""Structured Streaming jobs: continuous validation, upsert and running reports."""
