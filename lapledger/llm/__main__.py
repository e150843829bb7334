"""Command-line interface for corpus jobs: ``python -m lapledger.llm JOB --input FOLDER``."""

import argparse

from lapledger import cli
from lapledger.llm.jobs import JOBS


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per corpus job."""
    parser = argparse.ArgumentParser(
        "lapledger.llm", description="Training corpora on Spark."
    )
    cli.add_jobs(parser, JOBS)
    return parser


if __name__ == "__main__":
    cli.main(parser=build_parser())
