"""Structured Streaming jobs over the invoice landing table."""
