"""Entry point for ``python -m moodtape`` and ``spark-submit``."""

from moodtape.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
