"""CLI entry point: run `python -m tillcast` or pass this file to spark-submit."""

from tillcast.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
