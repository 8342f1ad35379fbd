"""Entry point for ``python -m ledgermark.llm`` and spark-submit."""

from ledgermark.llm.cli import main

main()
