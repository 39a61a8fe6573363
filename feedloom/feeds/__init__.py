"""Ingestion of push feeds into topics, and the end-to-end pipelines built on it."""
