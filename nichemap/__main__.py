"""Entry point for ``python -m nichemap`` and ``spark-submit``."""

from nichemap.cli import main

if __name__ == "__main__":
    main()
