"""CLI entry point. Run with `python -m tillroll`, or pass this file to spark-submit."""

from tillroll.cli import main

if __name__ == "__main__":
    main()
