"""Deterministic samples with a hard size limit, for fitting models and indexes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.numeric import DEFAULT_SEED, uniform_draw
from staylake.llm.batches import to_valid_utf8
from staylake.operators.lookups import prepare_lookup
from staylake.scratch import materialize

_BUCKETS_PER_HALVING = 16


def bounded_sample(df: DataFrame, key: str, cost: Column, budget: int) -> DataFrame:
    """Sample rows by a hash of ``key``, keeping their total ``cost`` within ``budget``.

    Keys are hashed into fewer than 1,000 buckets of geometrically decreasing size. Whole buckets are
    selected, smallest first, if they fit the remaining budget. A table within budget is returned in full.
    """
    draw = uniform_draw("sample", DEFAULT_SEED, key) + 2.0**-53
    bucket = F.floor(F.log2(draw) * _BUCKETS_PER_HALVING)
    selected_buckets = []
    for bucket_id, bucket_cost in sorted(df.groupBy(bucket).agg(F.sum(cost)).collect()):
        if bucket_cost <= budget:
            selected_buckets.append(bucket_id)
            budget -= bucket_cost
    return df.filter(bucket.isin(selected_buckets))


def estimate_row_bytes() -> Column:
    """Estimate a row's in-memory size as the byte length of ``text`` plus a fixed overhead."""
    return F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 64


def labelled_ids(docs: DataFrame, labels: DataFrame, cost: Column) -> DataFrame:
    """Return the ``doc_id``, label columns and ``cost`` of each document whose ``label`` is 0 or 1.

    Label rows are deduplicated by ``doc_id``, keeping the maximum by ``label``, then the other columns.
    """
    extra_cols = [name for name in labels.columns if name not in ("doc_id", "label")]
    deduped_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.struct("label", *extra_cols)).alias("marks"))
        .select("doc_id", "marks.*")
    )
    return materialize(
        docs.select("doc_id", cost.alias("cost")).join(
            prepare_lookup(deduped_labels), "doc_id"
        )
    )


def sample_texts(docs: DataFrame, strata: Sequence[tuple[DataFrame, int]]) -> DataFrame:
    """Sample each stratum of ``labelled_ids`` within its budget and return the texts and labels."""
    combined, *samples = (
        bounded_sample(ids, "doc_id", F.col("cost"), budget) for ids, budget in strata
    )
    for sample in samples:
        combined = combined.union(sample)
    sampled_ids = combined.drop("cost").distinct()
    return docs.select("doc_id", to_valid_utf8("text").alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
