"""Entry point for ``python -m tablelore`` and ``spark-submit``."""

from tablelore.cli import main

raise SystemExit(main())
