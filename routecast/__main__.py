"""Entry point for ``python -m routecast`` and ``spark-submit``."""

from routecast.cli import main

if __name__ == "__main__":
    main()
