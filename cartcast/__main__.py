"""Entry point for ``python -m cartcast`` and ``spark-submit``."""

import sys

from cartcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
