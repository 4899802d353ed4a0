"""CLI entry point. Run with `python -m scorebook`, or pass this file to spark-submit."""

from scorebook.cli import main

main()
