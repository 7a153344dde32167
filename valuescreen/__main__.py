"""CLI entry point for ``python -m valuescreen`` and ``spark-submit``."""

from valuescreen.cli import main

raise SystemExit(main())
