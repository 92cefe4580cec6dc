"""Entry point for ``python -m eventclass`` and ``spark-submit eventclass/__main__.py``."""

import sys

from eventclass.cli import main

if __name__ == "__main__":
    sys.exit(main())
