"""CLI entry point: ``python -m moodwire`` or ``spark-submit moodwire/__main__.py``."""

import sys

from moodwire.cli import main

sys.exit(main())
