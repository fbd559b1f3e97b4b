"""Entry point for ``python -m feedgauge``; can also be passed to ``spark-submit``."""

from feedgauge.cli import main

main()
