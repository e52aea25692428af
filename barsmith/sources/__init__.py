"""Readers and ingestion of the raw bar sources."""
