"""CLI entry point for ``python -m terrace`` and ``spark-submit terrace/__main__.py``."""

import sys

from terrace.cli import main

sys.exit(main())
