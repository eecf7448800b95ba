"""Text operator CLI entry point for ``python -m driftline.llm`` and ``spark-submit``."""

import sys

from driftline.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
