"""Entry point for `python -m airledger` and for `spark-submit`."""

import sys

from airledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
