"""CLI entry point for the corpus jobs: ``python -m starweave.llm JOB DATA_DIR``."""

from starweave.cli import main
from starweave.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
