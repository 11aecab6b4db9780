"""CLI entry point. Run `python -m starloom --help` to list jobs, or launch with spark-submit."""

import sys

from starloom.cli import main

sys.exit(main())
