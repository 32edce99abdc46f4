"""CLI entry point: `python -m tickertone JOB DATA_DIR [options]`."""

from tickertone.cli import main

if __name__ == "__main__":
    main()
