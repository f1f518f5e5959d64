"""CLI entry point for ``python -m deckmeet`` and ``spark-submit deckmeet/__main__.py``."""

from deckmeet.cli import main

raise SystemExit(main())
