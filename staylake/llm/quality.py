"""A quality classifier: pooled random-indexing word vectors, scored by a small network."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staylake.llm.batches import map_texts
from staylake.llm.network import Network, TrainingConfig, train_network
from staylake.llm.samples import labelled_ids, sample_texts
from staylake.llm.vectors import as_matrix
from staylake.llm.word_vectors import (
    RandomIndexingConfig,
    WordVectors,
    learn_word_vectors,
)
from staylake.schemas import DOUBLE

# Below 0.5 because dropping a good document costs more than keeping a poor one.
KEEP_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """A text quality scorer. Its size is fixed by its config, so it can be shipped with each task."""

    vectors: WordVectors
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, based only on its words.

        Identical texts get identical scores. Null and empty texts are scored as the zero vector,
        and long texts are pooled without truncation.
        """
        return map_texts(self._probabilities, DOUBLE, text)

    def _probabilities(self, texts: list[str]) -> np.ndarray:
        return self.network.probabilities(self.vectors.pool(texts))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    indexing_config: RandomIndexingConfig = RandomIndexingConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on up to ``max_rows`` labelled ones.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``quality`` (1 = good).
    Rows with a null id or label are not used as training examples, and the maximum label is used if
    an id has several. Duplicate documents are kept. With no labelled documents, including empty
    input, every text scores 0.5; with only one class, all texts get the same score. Other columns
    in either input are ignored regardless of name.
    """
    vectors = learn_word_vectors(docs, indexing_config)
    quality_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    sample = sample_texts(
        docs, [(labelled_ids(docs, quality_labels, F.lit(1)), max_rows)]
    )
    pooled = map_texts(
        lambda texts: list(vectors.pool(texts)), ArrayType(DOUBLE), sample.text
    )
    sort_key = F.xxhash64("doc_id", "text").alias("order")

    table = (
        sample.select(sort_key, "label", pooled.alias("pooled"))
        .toArrow()
        .sort_by("order")
    )
    features = as_matrix(table["pooled"], vectors.pooled_size)
    return QualityModel(
        vectors, train_network(features, table["label"].to_numpy(), training_config)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, preserving all columns.

    This filter needs no shuffle, and duplicate rows are either all kept or all dropped.
    """
    return docs.filter(model.score(docs["text"]) >= threshold)
