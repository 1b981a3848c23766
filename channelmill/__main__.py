"""Entry point for `python -m channelmill` and `spark-submit`."""

import sys

from channelmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
