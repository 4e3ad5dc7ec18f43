"""Entry point for ``python -m cinetally`` and for spark-submit."""

import sys

from cinetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
