"""Run a corpus job on a directory of input tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import signature

from pyspark.sql import SparkSession

from staylake.llm import queries
from staylake.session import start_session

JOBS = (
    queries.page_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.license_findings,
    queries.simhash_groups,
    queries.benchmark_leaks,
    queries.mix_sources,
    queries.embedding_neighbours,
    queries.archived_pages,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="staylake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--inputs", dest="data_dir", required=True, help="folder of tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if "folder" in signature(job).parameters:
            subparser.add_argument(
                "--folder", required=True, help="new folder for the binary files"
            )
        if "model_dir" in signature(job).parameters:
            subparser.add_argument(
                "--model-dir", help="use the model saved here, or save it here"
            )

    kwargs = vars(parser.parse_args(argv))
    job = kwargs.pop("job")
    output_path = kwargs.pop("output")
    job(spark or start_session(), **kwargs).write.parquet(output_path)


if __name__ == "__main__":
    main()
