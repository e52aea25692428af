"""Structured Streaming jobs that match their batch counterparts."""
