"""CLI entry point for ``python -m tractwise`` and ``spark-submit``."""

from tractwise.cli import main

main()
