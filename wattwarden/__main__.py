"""Entry point for ``python -m wattwarden`` and ``spark-submit``."""

import sys

from wattwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
