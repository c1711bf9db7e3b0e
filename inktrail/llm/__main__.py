"""Command-line entry point for corpus jobs: `python -m inktrail.llm JOB CORPUS OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from inktrail.llm import queries
from inktrail.session import build_session

JOBS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.shingle_classes,
    queries.embedding_duplicates,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.document_token_counts,
    queries.source_mix,
    queries.document_shards,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="python -m inktrail.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("corpus", help="the folder of corpus tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job over its full input table. Fails if the output folder already exists."""
    args = build_parser().parse_args(argv)
    args.job(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
