"""Entry point for ``python -m panelwise.llm`` and ``spark-submit``."""

from panelwise.llm.cli import main

if __name__ == "__main__":
    main()
