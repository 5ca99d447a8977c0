"""Entry point for ``python -m farelake`` and ``spark-submit``."""

from farelake.cli import main

main()
