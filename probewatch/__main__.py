"""Entry point for `python -m probewatch` and spark-submit."""

import sys

from probewatch.cli import main

sys.exit(main())
