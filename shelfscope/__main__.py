"""CLI entry point for ``python -m shelfscope`` or ``spark-submit shelfscope/__main__.py``."""

from shelfscope.cli import main

if __name__ == "__main__":
    main()
