"""Entry point for ``python -m chatlake`` and ``spark-submit``."""

import sys

from chatlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
