"""Batch and streaming Spark jobs for sensor and market feeds."""
