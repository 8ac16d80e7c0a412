"""Entry point for `python -m tallyhouse` and for spark-submit."""

import sys

from tallyhouse.cli import main

sys.exit(main())
