"""Structured Streaming jobs over delivered invoice-line and customer-change files."""
