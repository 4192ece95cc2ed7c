"""Entry point for `python -m courtlake` and `spark-submit`."""

from courtlake.cli import main

if __name__ == "__main__":
    main()
