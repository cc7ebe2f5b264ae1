"""CLI entry point."""

from tillwork.cli import main

main()
