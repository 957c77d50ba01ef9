"""Structured Streaming jobs that update stored tables with each micro-batch."""
