"""Incremental ingest, de-duplication, alerts and running aggregates over arriving files."""
