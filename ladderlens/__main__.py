"""CLI entry point for ``python -m ladderlens`` and ``spark-submit``."""

from ladderlens.cli import main

if __name__ == "__main__":
    main()
