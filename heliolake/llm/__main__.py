"""CLI entry point for corpus jobs: ``python -m heliolake.llm --help``."""

from heliolake.cli import main
from heliolake.llm.jobs import CORPUS_JOBS

if __name__ == "__main__":
    main(jobs=CORPUS_JOBS)
