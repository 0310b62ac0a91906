"""Entry point for ``python -m ridetide``. See :mod:`ridetide.cli`."""

import sys

from ridetide.cli import main

if __name__ == "__main__":
    sys.exit(main())
