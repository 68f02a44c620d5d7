"""Entry point for `python -m boardwatch` and spark-submit."""

from boardwatch.cli import main

main()
