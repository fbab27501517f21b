"""Command-line entry point for the training data jobs: `python -m termkin.llm <job> [options]`."""

from termkin.cli import main
from termkin.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
