"""Entry point for ``python -m loadbay`` and ``spark-submit``."""

from loadbay.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
