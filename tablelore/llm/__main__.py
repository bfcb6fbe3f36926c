"""CLI entry point for the corpus jobs: ``python -m tablelore.llm JOB DATA_DIR [options]``."""

from tablelore.cli import main
from tablelore.llm import jobs

raise SystemExit(main(modules=[jobs]))
