"""Entry point for ``python -m coldfit`` and ``spark-submit``."""

from coldfit.cli import main

if __name__ == "__main__":
    main()
