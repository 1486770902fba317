"""CLI entry point. Run ``python -m tallyworks``, or pass this file to ``spark-submit``."""

import sys

from tallyworks.cli import main

sys.exit(main())
