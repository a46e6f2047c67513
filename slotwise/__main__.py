"""Entry point for ``python -m slotwise`` and ``spark-submit``."""

from slotwise.cli import main

if __name__ == "__main__":
    main()
