"""Entry point for ``python -m heliolake`` and ``spark-submit``."""

from heliolake.cli import main

if __name__ == "__main__":
    main()
