"""Entry point for ``python -m vulnlake`` and for spark-submit."""

import sys

from vulnlake.cli import main

sys.exit(main())
