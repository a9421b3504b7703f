"""CLI entry point for ``python -m spanbook`` and spark-submit."""

from spanbook.cli import main

if __name__ == "__main__":
    main()
