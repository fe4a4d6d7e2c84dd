"""Entry point for ``python -m wardstar``."""

from wardstar.cli import main

main()
