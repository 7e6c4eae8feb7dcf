"""Run a corpus job from the command line: ``python -m panelwatch.llm <job> <data folder> [options]``."""

from panelwatch.cli import main
from panelwatch.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
