"""CLI entry point for ``python -m wordweir`` and ``spark-submit``."""

from wordweir.cli import main

if __name__ == "__main__":
    main()
