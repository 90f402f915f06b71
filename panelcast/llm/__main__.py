"""Command-line entry point for the corpus jobs: ``python -m panelcast.llm JOB DATA_DIR``."""

from panelcast.cli import get_module_jobs, main
from panelcast.llm import queries

if __name__ == "__main__":
    main(available=get_module_jobs(queries))
