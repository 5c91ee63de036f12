"""Entry point for ``python -m tabmine`` and for ``spark-submit``."""

from tabmine.cli import main

main()
