"""Entry point for ``python -m tickerloom.llm`` and for ``spark-submit``."""

import sys

from tickerloom.cli import run
from tickerloom.llm.cli import build_parser
from tickerloom.session import build_session

if __name__ == "__main__":
    arguments = build_parser().parse_args()
    sys.exit(run(build_session(), arguments))
