"""Sensor feed: decoding, windowed aggregates, stream monitors, time series analysis and models."""
