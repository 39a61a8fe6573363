"""Readers for stored tables, broker topics and text files."""
