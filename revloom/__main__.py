"""CLI entry point for ``python -m revloom`` and ``spark-submit revloom/__main__.py``."""

from revloom.cli import main

if __name__ == "__main__":
    main()
