"""Entry point for ``python -m eventimpact`` and for ``spark-submit``."""

import sys

from eventimpact.cli import main

if __name__ == "__main__":
    sys.exit(main())
