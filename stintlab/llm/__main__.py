"""CLI entry point for the corpus jobs: `python -m stintlab.llm JOB DATA_DIR [options]`."""

from stintlab.cli import get_module_jobs, main
from stintlab.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
