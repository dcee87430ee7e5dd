"""Entry point for ``python -m bankmart``."""

import sys

from bankmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
