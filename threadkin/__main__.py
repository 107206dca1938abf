"""Entry point for ``python -m threadkin`` and ``spark-submit``."""

from threadkin.cli import main

if __name__ == "__main__":
    main()
