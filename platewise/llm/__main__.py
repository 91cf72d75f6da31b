"""Run one corpus job from the command line."""

from platewise.cli import get_module_jobs, main
from platewise.llm import jobs

if __name__ == "__main__":
    main(available=get_module_jobs(jobs))
