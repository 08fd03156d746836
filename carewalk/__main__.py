"""Entry point for `python -m carewalk` and for `spark-submit`."""

import sys

from carewalk.cli import main

if __name__ == "__main__":
    sys.exit(main())
