"""CLI entry point for ``python -m obsflow`` and ``spark-submit obsflow/__main__.py``."""

from obsflow.cli import main

if __name__ == "__main__":
    main()
