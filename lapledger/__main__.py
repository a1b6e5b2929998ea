"""Entry point for ``python -m lapledger`` and ``spark-submit``."""

import sys

from lapledger.cli import main

sys.exit(main())
