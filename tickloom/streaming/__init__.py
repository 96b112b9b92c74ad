"""Structured Streaming jobs over live trade messages."""
