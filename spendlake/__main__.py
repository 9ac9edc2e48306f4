"""CLI entry point for `python -m spendlake` and spark-submit."""

from spendlake.cli import main

if __name__ == "__main__":
    main()
