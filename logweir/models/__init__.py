"""Models trained on access log records."""
