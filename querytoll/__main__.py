"""Entry point for `python -m querytoll` and spark-submit."""

import sys

from querytoll.cli import main

if __name__ == "__main__":
    sys.exit(main())
