"""``python -m waypulse``; this file is also the one to hand to ``spark-submit``."""

import sys

from waypulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
