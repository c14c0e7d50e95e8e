"""Entry point for `python -m firstlight` and spark-submit."""

from firstlight.cli import main

if __name__ == "__main__":
    main()
