"""Run a job: ``python -m lexiloom``, or pass this file to ``spark-submit``."""

import sys

from lexiloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
