"""Package entry point. Run `python -m countinghouse` or pass this file to `spark-submit`."""

import sys

from countinghouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
