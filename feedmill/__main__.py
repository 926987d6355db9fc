"""CLI entry point for ``python -m feedmill``."""

from feedmill.cli import main

main()
