"""Generators for small test corpora. All words, texts, junk and insults are synthetic."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import table

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo".split()
WORDS = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]
STOP_WORDS = "the of and to a in is that".split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "two words", "İß 😀    é \x00 終"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "cell component_id copies cost count digest factor fingerprint found item key label mask node "
    "order original payload rank rate root score shard spans start tokens value"
).split()


def prose(draw: random.Random, words: int) -> str:
    def sample_word() -> str:
        return draw.choice(STOP_WORDS if draw.random() < 0.3 else WORDS)

    return " ".join(sample_word() + "." * (draw.random() < 0.1) for _ in range(words))


def junk(draw: random.Random, words: int) -> str:
    """Generate low-quality text: a link list, symbol-heavy text or a single repeated word."""
    parts = prose(draw, words).split()
    repeated = [draw.choice(WORDS)] * words
    return draw.choice([" | ".join(parts), "### ".join(parts), " ".join(repeated)])


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[draw.randrange(len(words))] = draw.choice(WORDS)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name clashes."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )
