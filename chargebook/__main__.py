"""Entry point for ``python -m chargebook``; pass to ``spark-submit`` to run on a cluster."""

import sys

from chargebook.cli import main

sys.exit(main())
