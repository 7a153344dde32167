"""Readers for stored tables, landed files, raw provider responses and screening requests."""
