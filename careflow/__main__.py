"""Entry point for ``python -m careflow`` and ``spark-submit``."""

import sys

from careflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
