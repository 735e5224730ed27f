"""Command-line entry point for the corpus jobs: `python -m starcast.llm <job> [options]`."""

from starcast.cli import discover_jobs, main
from starcast.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
