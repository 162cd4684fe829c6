"""Entry point for ``python -m shelfscope.llm`` and ``spark-submit``."""

from shelfscope.llm.cli import main

if __name__ == "__main__":
    main()
