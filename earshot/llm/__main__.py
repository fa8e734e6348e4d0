"""CLI entry point for ``python -m earshot.llm`` and ``spark-submit``."""

from earshot.llm.cli import main

if __name__ == "__main__":
    main()
