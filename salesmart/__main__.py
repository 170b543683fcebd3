"""Entry point for ``python -m salesmart``."""

from salesmart.cli import main

if __name__ == "__main__":
    main()
