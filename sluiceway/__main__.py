"""CLI entry point for `python -m sluiceway` and `spark-submit`."""

from sluiceway.cli import main

if __name__ == "__main__":
    main()
