"""Tokenize amenity lists and categorize the tokens using keyword rules.

Scraped lists look like JSON but are often truncated, so they are split on commas, not parsed.
A rule table has the columns ``priority``, ``category`` and ``keyword``. Keywords are matched as
literal, case-insensitive substrings; the lowest priority value takes precedence.

Almost all lists draw on the same few thousand items. Column expressions would clean each occurrence
and test it against each rule, which costs more than all other cleaning combined. The Arrow UDFs
here do both once per distinct item in a batch, without a shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staylake import schemas
from staylake.operators.lookups import prepare_lookup

UNCATEGORIZED = "Other"
MAX_RULES_IN_TASK = 5_000

# (pattern, replacement) pairs applied in order to each raw token. Escapes are not decoded.
_TOKEN_CLEANUP_STEPS = (
    (r"\\u[[:xdigit:]]{4}|\\/", ""),
    (r"['\"]", ""),
    ("  ", " "),
    (r"[\[\]\\]", ""),
    (r"^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$", ""),
)
_TOKEN_SCHEMA = schemas.build_schema(
    position=schemas.INT, token=schemas.TEXT, category=schemas.TEXT
)
_KEYWORD_PREFIX_LENGTH = 3

Rules = Sequence[tuple[str, str]]


def join_matching_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``tokens`` to every rule whose keyword is a substring of its ``token``.

    A keyword can only match where its prefix does, so this equi-joins keyword prefixes to the
    token's character n-grams, then filters on the full keyword.
    """
    token = F.col("token")
    keyword = F.lower("keyword")
    ngrams = [
        F.regexp_extract_all(token, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in range(_KEYWORD_PREFIX_LENGTH + 1)
    ]
    return (
        tokens.withColumn("_anchor", F.explode(F.array_distinct(F.concat(*ngrams))))
        .join(
            rules.withColumn("_anchor", keyword.substr(1, _KEYWORD_PREFIX_LENGTH)),
            "_anchor",
        )
        .filter(token.contains(keyword))
        .drop("_anchor")
    )


class Categorizer:
    """Applies a rule table to the ``amenities`` text of each row.

    Up to ``max_rules_in_task`` rules are shipped in the UDF closure. A larger rule table is joined
    to the distinct tokens instead.
    """

    def __init__(self, rules: DataFrame, max_rules_in_task: int = MAX_RULES_IN_TASK):
        rule_rows = rules.select("priority", F.lower("keyword"), "category").take(
            max_rules_in_task + 1
        )
        fits_in_task = len(rule_rows) <= max_rules_in_task
        self._in_task = [rule[1:] for rule in sorted(rule_rows)] if fits_in_task else []
        self._to_join = None if fits_in_task else rules

    def token_rows(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per non-empty ``token``, with its list ``position`` and ``category``."""
        rules = self._in_task

        @F.arrow_udf(ArrayType(_TOKEN_SCHEMA))
        def tokenize(texts: pa.Array) -> pa.Array:
            return _build_token_lists(_parse_batch(texts, rules))

        tokens = df.select(*keep, F.inline(tokenize("amenities")))
        if self._to_join is None:
            return tokens
        best_matches = (
            join_matching_rules(tokens.select("token").distinct(), self._to_join)
            .groupBy("token")
            .agg(F.min_by("category", "priority").alias("winner"))
        )
        joined = tokens.join(prepare_lookup(best_matches), "token", "left")
        categorized = joined.withColumn("category", F.coalesce("winner", "category"))
        return categorized.select(tokens.columns)

    def with_category_map(
        self, df: DataFrame, output_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Add a map from each category to its tokens, both sorted; ``key_cols`` identify a row.

        Duplicates are kept. Uncategorized tokens are dropped, and the map is null if none remain.
        """
        if self._to_join is None:
            rules = self._in_task

            @F.arrow_udf(schemas.AMENITIES)
            def group_by_category(texts: pa.Array) -> pa.Array:
                return _build_category_maps(_parse_batch(texts, rules))

            return df.withColumn(output_col, group_by_category("amenities"))

        entries = F.sort_array(F.collect_list(F.struct("category", "members")))
        category_maps = (
            self.token_rows(df, key_cols)
            .filter(F.col("category") != UNCATEGORIZED)
            .groupBy(*key_cols, "category")
            .agg(F.sort_array(F.collect_list("token")).alias("members"))
            .groupBy(*key_cols)
            .agg(F.map_from_entries(entries).alias(output_col))
        )
        return df.join(category_maps, list(key_cols), "left")


class _TokenBatch(NamedTuple):
    """Dictionary-encoded ``tokens`` and their ``categories`` for a batch of ``size`` lists."""

    size: int
    tokens: pa.Array
    categories: pa.Array
    # One entry per non-empty token occurrence: row index, list position and index into ``tokens``.
    row: np.ndarray
    position: np.ndarray
    which: np.ndarray


def _parse_batch(texts: pa.Array, rules: Rules) -> _TokenBatch:
    lists = pc.split_pattern(texts, ",")
    raw_tokens = lists.flatten().dictionary_encode()

    tokens = raw_tokens.dictionary
    for pattern, replacement in _TOKEN_CLEANUP_STEPS:
        tokens = pc.replace_substring_regex(tokens, pattern, replacement)
    # Lowercase in Python to match Spark; Arrow handles a few characters differently.
    tokens = pa.array([token.lower() for token in tokens.to_pylist()], pa.string())

    best_rule_idx = np.full(len(tokens), len(rules))
    for index, (keyword, _) in reversed(list(enumerate(rules))):
        best_rule_idx[np.asarray(pc.match_substring(tokens, keyword))] = index
    categories = pa.array([category for _, category in rules] + [UNCATEGORIZED]).take(
        best_rule_idx
    )

    row_idx = np.asarray(pc.list_parent_indices(lists))
    token_idx = np.asarray(raw_tokens.indices)
    position = (
        np.arange(1, len(row_idx) + 1, dtype=np.int32)
        - np.asarray(lists.offsets)[row_idx]
    )
    non_empty = np.asarray(pc.not_equal(tokens, ""))[token_idx]
    return _TokenBatch(
        len(texts),
        tokens,
        categories,
        row_idx[non_empty],
        position[non_empty],
        token_idx[non_empty],
    )


def _build_token_lists(batch: _TokenBatch) -> pa.Array:
    fields = [
        batch.position,
        batch.tokens.take(batch.which),
        batch.categories.take(batch.which),
    ]
    offsets = np.searchsorted(batch.row, np.arange(batch.size + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _TOKEN_SCHEMA.names)
    )


def _build_category_maps(batch: _TokenBatch) -> pa.Array:
    is_categorized = np.asarray(pc.not_equal(batch.categories, UNCATEGORIZED))[
        batch.which
    ]
    row_idx = batch.row[is_categorized]
    token_idx = batch.which[is_categorized]
    category_rank = np.asarray(pc.rank(batch.categories, tiebreaker="dense"))[token_idx]
    order = np.lexsort(
        [np.asarray(pc.rank(batch.tokens))[token_idx], category_rank, row_idx]
    )
    row_idx = row_idx[order]
    category_rank = category_rank[order]
    token_idx = token_idx[order]

    is_entry_start = np.ones(len(row_idx), dtype=bool)
    is_entry_start[1:] = (row_idx[1:] != row_idx[:-1]) | (
        category_rank[1:] != category_rank[:-1]
    )
    starts = np.flatnonzero(is_entry_start)
    map_values = pa.ListArray.from_arrays(
        np.append(starts, len(row_idx)), batch.tokens.take(token_idx)
    )
    offsets = np.searchsorted(row_idx[starts], np.arange(batch.size + 1))
    map_keys = batch.categories.take(token_idx[starts])
    is_null = pa.array(np.diff(offsets) == 0)
    return pa.MapArray.from_arrays(offsets, map_keys, map_values, mask=is_null)
