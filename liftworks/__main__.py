"""Entry point for `python -m liftworks` and spark-submit."""

import sys

from liftworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
