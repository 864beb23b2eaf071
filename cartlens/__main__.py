"""CLI entry point for ``python -m cartlens`` and ``spark-submit``."""

from cartlens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
