"""CLI entry point for ``python -m mastwatch`` and ``spark-submit``."""

from mastwatch.cli import main

if __name__ == "__main__":
    main()
