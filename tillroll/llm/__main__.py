"""Entry point for running the corpus jobs with ``python -m tillroll.llm JOB``."""

from tillroll import cli
from tillroll.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.find_module_jobs(jobs))
