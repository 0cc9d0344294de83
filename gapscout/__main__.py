"""Entry point for ``python -m gapscout`` and ``spark-submit``."""

from gapscout.cli import main

if __name__ == "__main__":
    main()
