"""Command-line interface: ``python -m slotwise.llm JOB DATA_DIR [options]``."""

from slotwise.cli import main
from slotwise.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
