"""CLI entry point for the corpus queries: ``python -m roadflow.llm <name> --input FOLDER``."""

from roadflow.cli import main
from roadflow.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
