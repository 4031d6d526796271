"""CLI entry point for ``python -m panelwise`` and ``spark-submit``."""

from panelwise.cli import main

if __name__ == "__main__":
    main()
