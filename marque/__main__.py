"""Entry point for ``python -m marque`` and for ``spark-submit``."""

from marque.cli import main

if __name__ == "__main__":
    main()
