"""Entry point for ``python -m millrace`` and ``spark-submit``."""

import sys

from millrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
