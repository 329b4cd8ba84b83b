"""Entry point for ``python -m pointframe`` and for ``spark-submit``."""

import sys

from pointframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
