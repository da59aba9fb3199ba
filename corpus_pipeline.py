"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last return ``COLUMNS``; extra columns are ignored regardless of name. Null text is treated as
empty, long text is never truncated, and empty input produces empty output. Duplicate rows are kept
or dropped together, except in the deduplication stage, which keeps only one of them.
"""

import logging
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import decontamination, mixing, quality, queries, simhash
from staylake.scratch import scratch_path
from staylake.session import start_session
from staylake.sources.commits import CommitFolder

logger = logging.getLogger(__name__)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Spark config key for the token store directory, which must be new. Defaults to a scratch path.
TOKEN_FOLDER_SETTING = "spark.staylake.tokenFolder"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keep all rows if there are no labels."""
    model = quality.fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs.select(*COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest ID (nulls last)."""
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of ID."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*COLUMNS), benchmark_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a balanced mixture of documents.

    A null source or language is its own category. Rows with the same ID get the same random value.
    """
    text = F.col("text")
    mixture = queries.balanced_mixture(mixing.vocabulary_topic(text))
    sampled_df = mixing.sample_mixture(
        docs.select(*COLUMNS), mixing.word_count(text), mixture
    )
    return sampled_df.select(*COLUMNS)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write rows with a non-null ID to a token store and return their locations and checksums."""
    return queries.store_tokens(docs, spark.conf.get(TOKEN_FOLDER_SETTING, None))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, checkpointing each stage's output as Parquet.

    Checkpoints go to ``work_folder``, which defaults to a new scratch directory. Completed stages
    are skipped so an interrupted run can resume; use a new directory when the inputs change.
    """
    work_folder = work_folder or scratch_path(spark, "pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = CommitFolder(spark, f"{work_folder}/{name}")
        if not checkpoint.latest():
            checkpoint.publish(stage(spark, docs, sf_dir).write.parquet, replaces=True)
        docs = spark.read.parquet(checkpoint.location(checkpoint.latest()))
        logger.info("%s left %d rows", name, docs.count())
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--inputs", required=True, help="folder of the input tables")
    parser.add_argument(
        "--tokens", required=True, help="new folder for the token store"
    )
    parser.add_argument(
        "--work", help="folder for each stage's result, from which a run resumes"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    run(
        start_session(settings={TOKEN_FOLDER_SETTING: args.tokens}),
        args.inputs,
        args.work,
    )


if __name__ == "__main__":
    main()
