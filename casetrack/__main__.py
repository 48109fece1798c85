"""Entry point for `python -m casetrack` and `spark-submit`."""

import sys

from casetrack.cli import main

if __name__ == "__main__":
    sys.exit(main())
