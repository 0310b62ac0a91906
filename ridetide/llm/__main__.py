"""Entry point for ``python -m ridetide.llm``."""

import sys

from ridetide.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
