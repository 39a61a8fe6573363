"""CLI entry point for ``python -m feedloom`` and ``spark-submit``."""

from feedloom.cli import main

main()
