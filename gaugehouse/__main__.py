"""Entry point for ``python -m gaugehouse`` and ``spark-submit``."""

import sys

from gaugehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
