"""Entry point for ``python -m plotlex``; also the application file for ``spark-submit``."""

import sys

from plotlex.cli import main

if __name__ == "__main__":
    sys.exit(main())
