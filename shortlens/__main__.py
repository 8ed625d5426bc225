"""Entry point for ``python -m shortlens`` and ``spark-submit``."""

import sys

from shortlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
