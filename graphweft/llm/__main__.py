"""Run a text job: ``python -m graphweft.llm JOB --data-dir DIR [options]``."""

import sys

from graphweft.cli import main
from graphweft.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
