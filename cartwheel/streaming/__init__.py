"""Structured Streaming ingestion of raw order extracts."""
