"""Writers that are safe to retry and never overwrite existing data."""
