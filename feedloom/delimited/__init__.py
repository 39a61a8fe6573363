"""Preview, profile and load delimited files that have a header row."""
