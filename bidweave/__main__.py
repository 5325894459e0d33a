"""Entry point for ``python -m bidweave`` and ``spark-submit``."""

import sys

from bidweave.cli import main

sys.exit(main())
