"""CLI entry point for the corpus jobs: ``python -m staylake.llm list``."""

from staylake.cli import main

if __name__ == "__main__":
    main(packages=("staylake.llm",))
