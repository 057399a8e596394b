"""Entry point for ``python -m volute`` and ``spark-submit``."""

from volute.cli import main

if __name__ == "__main__":
    main()
