"""Entry point for ``python -m foliowatch`` and for ``spark-submit``."""

import sys

from foliowatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
