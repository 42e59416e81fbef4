"""Command-line entry point for the corpus jobs: ``python -m cohortlens.llm JOB DATA_DIR``."""

from cohortlens.catalog import discover_jobs
from cohortlens.cli import main
from cohortlens.llm import jobs

if __name__ == "__main__":
    main(
        jobs=discover_jobs(jobs),
        description="Prepare text corpora for language-model training.",
    )
