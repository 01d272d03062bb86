"""Structured Streaming jobs for continuous feeds. Late-arriving rows are never dropped."""
