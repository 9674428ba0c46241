"""Entry point for ``python -m garimpo`` and for spark-submit."""

import sys

from garimpo.cli import main

sys.exit(main())
