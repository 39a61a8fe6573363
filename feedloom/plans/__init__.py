"""The catalog of named queries, their SQL equivalents and checks on their physical plans."""
