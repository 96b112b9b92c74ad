"""Readers for stored tables and for landed raw inputs (archives, pages, messages)."""
