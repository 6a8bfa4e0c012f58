"""Incremental and Structured Streaming landing of the feed log."""
