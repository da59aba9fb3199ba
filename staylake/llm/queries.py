"""Predefined corpus jobs that need only a SparkSession and a folder of ``<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (
    decontamination,
    mixing,
    quality,
    simhash,
    token_store,
    toxicity,
    warc,
)
from staylake.llm.html_text import extract_main_text
from staylake.llm.licenses import scan_licenses, sorted_labels
from staylake.llm.mixing import Margin, MixtureConfig
from staylake.llm.neighbours import nearest_neighbours
from staylake.llm.saved import load_or_fit
from staylake.scratch import materialize, scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
QUERY_SPACING = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def balanced_mixture(topic: Column | str) -> MixtureConfig:
    """Configure a mix of half the tokens that downweights large sources, languages and topics."""
    margins = [
        Margin("source", exponent=0.5),
        Margin("lang", exponent=0.7),
        Margin(topic, exponent=0.7),
    ]
    return MixtureConfig(margins, token_share=0.5)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag under ``balanced_mixture``."""
    profiles = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        mixing.vocabulary_topic(F.col("text")).alias("topic"),
        mixing.word_count(F.col("text")).alias("n_tokens"),
    )
    with_counts = mixing.assign_sample_counts(
        materialize(profiles), F.col("n_tokens"), balanced_mixture("topic")
    )
    selected = (F.col("copies") > 0).alias("selected")
    return with_counts.select(
        *profiles.columns, F.col("rate").alias("probability"), selected
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's quality probability and whether it meets the keep threshold."""
    docs = read_table(spark, data_dir, "documents")

    def fit() -> quality.QualityModel:
        return quality.fit_quality_model(docs, training_labels(spark, data_dir))

    model = load_or_fit(spark, quality.QualityModel, model_dir, fit)
    scored = docs.select("doc_id", model.score(docs["text"]).alias("score"))
    return _with_prediction(scored, quality.KEEP_THRESHOLD)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license mention positions and license notices found in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(sorted_labels(F.col("mentions.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("coverage").alias("score"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's toxicity probability and its flagged ``spans`` as JSON."""
    docs = read_table(spark, data_dir, "documents")

    def fit() -> toxicity.ToxicityModel:
        return toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir))

    model = load_or_fit(spark, toxicity.ToxicityModel, model_dir, fit)
    predictions = docs.select("doc_id", model.judge(docs["text"]).alias("verdict"))
    scored = predictions.select(
        "doc_id", "verdict.score", F.to_json("verdict.spans").alias("spans")
    )
    return _with_prediction(scored, toxicity.TOXIC_THRESHOLD)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each record's metadata."""
    folder = folder or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.resolve_revisits(
        warc.read_archives(spark, folder),
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def store_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token store, then read back each one's offset, length and checksum.

    ``folder`` defaults to a scratch folder. ``tokenizer_dir`` must contain ``TOKENIZER`` and
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    token_store.write_token_store(docs, folder, tokenizer_file, END_ID)
    stored = token_store.read_token_store(docs.sparkSession, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and return each document's offset, length and checksum."""
    return store_tokens(read_table(spark, data_dir, "documents"), folder)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
