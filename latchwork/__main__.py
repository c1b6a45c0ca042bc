"""CLI entry point for `python -m latchwork` and `spark-submit latchwork/__main__.py`."""

from latchwork.cli import main

if __name__ == "__main__":
    main()
