"""CLI entry point for ``python -m panelwatch`` and ``spark-submit``."""

from panelwatch.cli import main

if __name__ == "__main__":
    main()
