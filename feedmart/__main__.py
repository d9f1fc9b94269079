"""Entry point for ``python -m feedmart`` and ``spark-submit``."""

from feedmart.cli import main

if __name__ == "__main__":
    main()
