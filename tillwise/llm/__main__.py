"""Entry point for running the corpus jobs with ``python -m tillwise.llm``."""

from tillwise.cli import main
from tillwise.jobs import get_module_jobs
from tillwise.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
