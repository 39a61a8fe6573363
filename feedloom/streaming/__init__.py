"""Utilities to start, trigger, resume and monitor Structured Streaming queries."""
