"""Entry point for ``python -m tamis`` and ``spark-submit``."""

from tamis.cli import main

if __name__ == "__main__":
    main()
