"""Entry point for ``python -m reelkeep``."""

import sys

from reelkeep.cli import main

if __name__ == "__main__":
    sys.exit(main())
