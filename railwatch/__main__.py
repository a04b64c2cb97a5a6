"""Entry point for ``python -m railwatch`` and for ``spark-submit``."""

from railwatch.cli import main

if __name__ == "__main__":
    main()
