"""Entry point for running a job with ``python -m cohortlens`` or ``spark-submit``."""

from cohortlens.cli import main

if __name__ == "__main__":
    main()
