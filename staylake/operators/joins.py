"""Equi-join variants for null keys, hot keys and wide rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staylake.operators.layout import repartition_by_key
from staylake.operators.lookups import (
    broadcast_limit,
    fits_broadcast,
    hint_shuffle_hash,
)
from staylake.scratch import materialize

HOT_KEY_ROWS = 100_000
# Any further hot key accounts for under 1% of the rows and is left to AQE.
_MAX_HOT_KEYS = 100
# Each bitmap row holds a word index and a 64-bit word.
_BYTES_PER_WORD = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but treat null keys as equal."""
    key_aliases = {name: f"_right_{name}" for name in on}
    condition = reduce(
        and_, (F.equal_null(name, alias) for name, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def split_by_keys(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    hot_key_threshold: int = HOT_KEY_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys`` and rows that do not, using null-safe equality.

    ``keys`` must include each key's ``row_count``. If it is too large to broadcast, keys with at
    least ``hot_key_threshold`` rows are matched by a filter, a Bloom filter excludes most unmatched
    rows, and only the remainder is shuffled. Rows may be wide, so a shuffle hash join is used to
    avoid sorting them.
    """

    def split(subset: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
        matched = null_safe_join(subset, lookup, on, "left_semi")
        return matched, null_safe_join(subset, lookup, on, "left_anti")

    materialized_keys = materialize(keys)
    if fits_broadcast(materialized_keys):
        return split(df, F.broadcast(materialized_keys))

    def split_by_shuffle(subset: DataFrame) -> tuple[DataFrame, DataFrame]:
        num_words = broadcast_limit(subset.sparkSession) // _BYTES_PER_WORD
        if num_words < 1:
            return split(subset, hint_shuffle_hash(materialized_keys))
        candidates, excluded = _split_by_bloom_filter(
            subset, materialized_keys, on, num_words
        )
        matched, false_positives = split(
            candidates, hint_shuffle_hash(materialized_keys)
        )
        return matched, excluded.unionByName(false_positives)

    join_key = F.struct(*on)
    top_keys = materialized_keys.filter(
        F.col("row_count") >= hot_key_threshold
    ).orderBy(F.desc("row_count"))
    hot_keys = [
        key_json
        for (key_json,) in top_keys.select(F.to_json(join_key)).take(_MAX_HOT_KEYS)
    ]
    if not hot_keys:
        return split_by_shuffle(df)
    hot_key_array = F.from_json(
        F.lit(f"[{','.join(hot_keys)}]"),
        ArrayType(materialized_keys.select(*on).schema),
    )
    is_hot = F.array_contains(hot_key_array, join_key)
    cold_matched, unmatched = split_by_shuffle(df.filter(~is_hot))
    return df.filter(is_hot).unionByName(cold_matched), unmatched


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``keys``, without shuffling it.

    Uses a single-hash Bloom filter, broadcast as a bitmap of at most ``num_words`` rows.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_words = keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    bitmap = F.broadcast(materialize(bitmap_words))
    is_set = (word_idx == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def left_join_by_entity(
    df: DataFrame,
    details: DataFrame,
    entity_col: str,
    secondary_keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Left join on ``entity_col`` and ``secondary_keys``, partitioning by ``entity_col`` only.

    Spark reshuffles for each different set of join keys. Collecting each entity's details into a
    map lets wide rows be shuffled once for any number of such joins and windows. ``details`` must
    have unique keys and only a few rows per entity, such as one per period. If ``df`` has an
    explicit partition count, pass it as ``num_partitions`` so that both sides are co-partitioned.
    """
    value_cols = [
        name for name in details.columns if name not in (entity_col, *secondary_keys)
    ]
    entries = F.collect_list(F.struct(F.struct(*secondary_keys), F.struct(*value_cols)))
    detail_maps = (
        repartition_by_key(
            details.dropna(subset=list(secondary_keys)), num_partitions, entity_col
        )
        .groupBy(entity_col)
        .agg(F.map_from_entries(entries).alias("_details"))
    )
    return (
        df.join(detail_maps, entity_col, "left")
        .withColumn("_details", F.try_element_at("_details", F.struct(*secondary_keys)))
        .select(*df.columns, "_details.*")
    )
