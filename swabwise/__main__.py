"""CLI entry point. Run `python -m swabwise` or pass this file to `spark-submit`."""

from swabwise.cli import main

if __name__ == "__main__":
    main()
