"""Resample a corpus to target weights using iterative proportional fitting in pure Spark SQL.

Each value of a margin, such as a source or a language, has a scaling factor, and a document's
sampling rate is the product of its factors. The factors are fitted by raking: they are rescaled one
margin at a time to match expected token counts to their targets, until all margins converge. Raking
runs on token totals per combination of values, so a large source costs no more than a small one.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.numeric import DEFAULT_SEED, collection_literal, uniform_draw
from staylake.operators.lookups import broadcast_if_small
from staylake.scratch import materialize

logger = logging.getLogger(__name__)

# Keeps factors and their products finite when a value cannot reach its target.
_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class Margin:
    """Target token distribution over the values of ``column``.

    Shares are proportional to ``weights``, normalised over values that have tokens; unlisted values
    get zero. Without ``weights``, shares are proportional to each value's token count raised to
    ``exponent``: 1 preserves the distribution and 0 makes it uniform. Null is a regular value.
    """

    column: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def key(self) -> Column:
        value = F.col(self.column) if isinstance(self.column, str) else self.column
        return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))

    def weight(self, key: Column, token_count: Column) -> Column:
        if self.weights is None:
            raw_weight = F.pow(token_count, F.lit(self.exponent))
        else:
            weights_by_key = {
                "" if value is None else f"={value}": w
                for value, w in self.weights.items()
            }
            raw_weight = F.try_element_at(
                collection_literal(weights_by_key, "map<string,double>"), key
            )
        return F.coalesce(F.when(token_count > 0, raw_weight), F.lit(0.0))


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``token_share`` times the corpus tokens, distributed by ``margins``.

    Each document is sampled at most ``max_copies`` times. Raking compensates for this cap with
    other documents of the same value; a value with too few tokens overall misses its target. Raking
    stops when the error relative to the token budget is within ``tolerance`` or stops improving.
    """

    margins: Sequence[Margin]
    token_share: float = 0.5
    max_copies: int = 1
    tolerance: float = 1e-3
    max_sweeps: int = 50
    seed: int = DEFAULT_SEED


def word_count(text: Column) -> Column:
    """Count words as a tokenizer-free proxy for the token count. Return 0 for null."""
    return F.coalesce(
        F.regexp_count(text.cast("string"), F.lit(r"\S+")), F.lit(0)
    ).cast("long")


def vocabulary_topic(text: Column, num_topics: int = 8) -> Column:
    """Derive a topic id for corpora without topic labels, or null if the text has no long words.

    The id is a MinHash of the words with six or more letters, so texts with more vocabulary
    overlap are more likely to get the same id.
    """
    words = F.regexp_extract_all(F.lower(text.cast("string")), F.lit(r"\p{L}{6,}"), 0)
    min_hash = F.array_min(F.transform(words, lambda word: F.xxhash64(word)))
    return F.pmod(min_hash, F.lit(num_topics)).cast("int")


def assign_sample_counts(
    docs: DataFrame, token_count: Column, config: MixtureConfig
) -> DataFrame:
    """Add each row's calibrated sampling ``rate`` and sampled number of ``copies`` to ``docs``.

    ``copies`` is the rate stochastically rounded using a hash of ``doc_id``, so it is identical
    across runs and for duplicate rows; rows with a null id share one random value. A null or
    negative ``token_count`` is treated as zero, and such rows, like empty or very long texts, get
    the rate for their margin values. Existing ``rate`` and ``copies`` columns are overwritten, and
    all others pass through. Empty input produces empty output.
    """
    factor_dfs = rake(docs, token_count, config)
    prefix = uuid.uuid4().hex
    key_cols = [f"key_{prefix}_{index}" for index in range(len(factor_dfs))]
    factor_cols = [f"factor_{prefix}_{index}" for index in range(len(factor_dfs))]
    joined = docs.withColumns(
        {key_col: margin.key() for key_col, margin in zip(key_cols, config.margins)}
    )
    for key_col, factor_col, factor_df in zip(key_cols, factor_cols, factor_dfs):
        lookup = (
            broadcast_if_small(factor_df)
            .select("key", "factor")
            .toDF(key_col, factor_col)
        )
        joined = joined.join(lookup, key_col, "left")
    rate = _sampling_rate(factor_cols, config)
    copies = F.floor(rate + uniform_draw("mixture", config.seed, "doc_id")).cast("int")
    return joined.withColumns({"rate": rate, "copies": copies}).drop(
        *key_cols, *factor_cols
    )


def sample_mixture(
    docs: DataFrame, token_count: Column, config: MixtureConfig
) -> DataFrame:
    """Return one row per copy assigned by ``assign_sample_counts``, including its ``rate``."""
    with_counts = assign_sample_counts(docs, token_count, config)
    return with_counts.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(1), "copies"))
    ).drop("copies")


def rake(
    docs: DataFrame, token_count: Column, config: MixtureConfig
) -> list[DataFrame]:
    """Return one DataFrame per margin with each ``key``, its token ``target`` and fitted ``factor``."""
    key_cols = [
        margin.key().alias(f"key_{index}")
        for index, margin in enumerate(config.margins)
    ]
    doc_tokens = docs.select(
        *key_cols, F.greatest(token_count, F.lit(0)).alias("tokens")
    )
    cells = materialize(
        doc_tokens.groupBy(*doc_tokens.columns[:-1]).agg(
            F.sum("tokens").alias("tokens")
        )
    )
    budget = config.token_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    factor_dfs = [
        _initial_margin_targets(cells, index, budget, config)
        for index in range(len(key_cols))
    ]

    error = float("inf")
    for _ in range(config.max_sweeps if budget else 0):
        for index in range(len(factor_dfs)):
            factor_dfs[index] = _fit_margin(cells, factor_dfs, index, config)
        total_gap = reduce(DataFrame.union, factor_dfs).agg(F.sum("gap")).first()[0]
        prev_error, error = error, total_gap / budget
        if error <= config.tolerance or abs(prev_error - error) <= error / 100:
            break
    if budget and error > config.tolerance:
        logger.warning(
            "The mix misses its targets by %.2f%% of its tokens", 100 * error
        )
    return factor_dfs


def _sampling_rate(factor_cols: Sequence[str], config: MixtureConfig) -> Column:
    return F.least(
        reduce(mul, map(F.col, factor_cols)), F.lit(float(config.max_copies))
    )


def _initial_margin_targets(
    cells: DataFrame, margin_index: int, budget: float, config: MixtureConfig
) -> DataFrame:
    """Compute one margin's targets and initialise its factors assuming independent margins."""
    token_count = F.col("tokens")
    totals = cells.groupBy(F.col(f"key_{margin_index}").alias("key")).agg(
        F.sum(token_count).alias("tokens")
    )
    weight = config.margins[margin_index].weight(F.col("key"), token_count)
    weighted = materialize(totals.withColumn("weight", weight))
    target = (
        F.col("weight") * budget / (weighted.agg(F.sum("weight")).first()[0] or 1.0)
    )
    share_correction = config.token_share ** (1 - 1 / len(config.margins))
    factor = F.coalesce(
        F.try_divide(target, token_count * share_correction), F.lit(0.0)
    )
    return weighted.select("key", target.alias("target"), factor.alias("factor"))


def _fit_margin(
    cells: DataFrame,
    factor_dfs: Sequence[DataFrame],
    margin_index: int,
    config: MixtureConfig,
) -> DataFrame:
    """Rescale one margin's factors to its targets; ``gap`` is the absolute error before the update."""
    for index, factor_df in enumerate(factor_dfs):
        lookup_cols = [f"{name}_{index}" for name in ("key", "target", "factor")]
        lookup = (
            broadcast_if_small(factor_df)
            .select("key", "target", "factor")
            .toDF(*lookup_cols)
        )
        cells = cells.join(lookup, lookup_cols[0])
    rate = _sampling_rate(
        [f"factor_{index}" for index in range(len(factor_dfs))], config
    )
    margin_cols = [
        F.col(f"{name}_{margin_index}").alias(name)
        for name in ("key", "target", "factor")
    ]
    totals = cells.groupBy(*margin_cols).agg(
        F.sum(F.col("tokens") * rate).alias("expected")
    )
    scaled_factor = F.coalesce(
        F.col("factor") * F.try_divide("target", "expected"), F.lit(0.0)
    )
    return materialize(
        totals.select(
            "key",
            "target",
            F.least(scaled_factor, F.lit(_MAX_FACTOR)).alias("factor"),
            F.abs(F.col("target") - F.col("expected")).alias("gap"),
        )
    )
