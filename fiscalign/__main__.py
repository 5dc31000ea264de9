"""Entry point for ``python -m fiscalign`` and for ``spark-submit``."""

from fiscalign.cli import main

main()
