"""CLI entry point for ``spark-submit``, which cannot run a module."""

from gondola.cli import main

if __name__ == "__main__":
    main()
