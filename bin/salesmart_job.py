"""CLI entry point for ``spark-submit``, which cannot run a package directly."""

from salesmart.cli import main

if __name__ == "__main__":
    main()
