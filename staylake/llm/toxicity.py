"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The CRF is trained on word-level labels. When only document-level labels are available, word labels
are derived from cues: words or prefixes that are significantly overrepresented in toxic documents.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staylake.llm.batches import map_texts, text_chunks
from staylake.llm.chain_crf import ChainCrf, TaggedBatch, train_crf
from staylake.llm.hashing import HashIndex, random_hashes
from staylake.llm.network import sigmoid
from staylake.llm.samples import labelled_ids, sample_texts, estimate_row_bytes
from staylake.llm.words import Tokens
from staylake.schemas import DOUBLE, LONG, build_schema

TOXIC_THRESHOLD = 0.5
MAX_SAMPLE_BYTES = 16 << 20
PREDICTION_SCHEMA = build_schema(
    score=DOUBLE,
    spans=ArrayType(build_schema(start=LONG, end=LONG, probability=DOUBLE)),
)

_TOXIC_SHARE_OF_SAMPLE = 0.25
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SUFFIX_LENGTH = 3
_PASSAGE_WORDS = 256
# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean documents.
_MIN_RATE_RATIO = 10
_TRAINING_BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that score documents from its marginals."""

    tagger: ChainCrf
    score_weights: np.ndarray

    def judge(self, text: Column) -> Column:
        """Predict a text's toxicity probability (``score``) and its toxic ``spans``.

        A span is a run of words that each have a toxicity probability of at least 0.5, given as
        zero-based, end-exclusive character offsets. Null and empty texts have no spans and score as
        clean. Identical texts get identical scores. Long texts are tagged in full and scored by
        their most toxic passage.
        """
        return map_texts(self._judge_texts, PREDICTION_SCHEMA, text)

    def _judge_texts(self, texts: list[str]) -> list[tuple]:
        tokens = Tokens(texts)
        marginals = self.tagger.marginals(_extract_features(tokens), tokens.follows)
        scores = sigmoid(
            (_document_features(marginals, tokens) * self.score_weights).sum(1)
        )

        is_toxic = marginals >= 0.5
        continues_span = is_toxic & np.roll(is_toxic, 1) & tokens.follows
        first_indices = np.flatnonzero(is_toxic & ~continues_span)
        last_indices = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
        spans = [[] for _ in texts]
        for first, last in zip(first_indices, last_indices):
            probability = marginals[first : last + 1].mean()
            spans[tokens.owners[first]].append((*tokens.span(first, last), probability))
        # Floating-point error varies with batch position; round so identical texts score the same.
        return list(zip(scores.round(9).tolist(), spans))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on at most ``max_sample_bytes`` of untruncated labelled texts, up to a quarter toxic.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    ``spans`` optionally names a column of ``labels`` with the ``start`` and ``end`` of each toxic
    span. Rows with a null id or label are skipped, conflicting labels for an id resolve to the
    maximum, and texts are deduplicated. If no toxic words can be learned (e.g. from empty input),
    all texts get the same score. Other columns of either table are ignored regardless of name.
    """
    span_cols = [F.col(spans).alias("spans")] if spans else []
    annotations = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label"), *span_cols
    )
    ids = labelled_ids(docs, annotations, estimate_row_bytes())
    toxic_bytes = int(max_sample_bytes * _TOXIC_SHARE_OF_SAMPLE)
    toxic_ids = ids.filter(ids.label == 1)
    clean_ids = ids.filter(ids.label == 0)
    sample_df = sample_texts(
        docs, [(toxic_ids, toxic_bytes), (clean_ids, max_sample_bytes - toxic_bytes)]
    )
    sample = (
        sample_df.withColumn("doc_id", F.xxhash64("doc_id", "text"))
        .toArrow()
        .sort_by("doc_id")
    )
    sample = sample.filter(pa.array(_is_novel(sample["text"].combine_chunks())))

    label_counts = dict(ids.groupBy("label").count().collect())
    return _train(sample, [label_counts.get(label, 0) for label in (0, 1)])


def _train(sample: pa.Table, label_counts: Sequence[int]) -> ToxicityModel:
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    cues = None if "spans" in sample.column_names else _find_cues(texts, labels)
    tagger = train_crf(
        lambda: (
            _build_tagged_batch(*batch, cues)
            for batch in _iter_training_batches(sample)
        )
    )

    features = [_document_features(np.zeros(0), Tokens([]))]
    for _, tokens in _iter_training_batches(sample):
        marginals = tagger.marginals(_extract_features(tokens), tokens.follows)
        features.append(_document_features(marginals, tokens))
    # Weight each class by its inverse sampling rate to restore the base rate.
    class_weights = np.array(label_counts) / np.bincount(labels, minlength=2).clip(1)
    return ToxicityModel(
        tagger,
        _fit_logistic_regression(np.vstack(features), labels, class_weights[labels]),
    )


def _iter_training_batches(sample: pa.Table) -> Iterator[tuple[pa.Table, Tokens]]:
    start = 0
    for chunk in text_chunks(sample["text"].combine_chunks(), _TRAINING_BATCH_BYTES):
        yield sample.slice(start, len(chunk)), Tokens(chunk.to_pylist())
        start += len(chunk)


def _build_tagged_batch(
    rows: pa.Table, tokens: Tokens, cues: HashIndex | None
) -> TaggedBatch:
    """Tag the words of ``rows`` from annotated spans, or by matching ``cues`` in toxic rows."""
    features = np.stack(list(_extract_features(tokens)))
    if cues is None:
        row_spans = (spans or [] for spans in rows["spans"].to_pylist())
        tags = tokens.overlapping(
            [[(span["start"], span["end"]) for span in spans] for spans in row_spans]
        )
    else:
        has_cue = np.any(
            [cues.numbers(row) < len(cues) for row in _select_cue_features(features)],
            axis=0,
        )
        tags = has_cue & (rows["label"].to_numpy()[tokens.owners] == 1)
    return TaggedBatch(features, tokens.follows, tags)


def _extract_features(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield hashed feature rows: each word, its prefixes, its suffix and its two adjacent words."""
    word_hashes = tokens.hashes()
    salts = iter(random_hashes(len(_PREFIX_LENGTHS) + 4, 0))
    yield word_hashes ^ next(salts)
    for length in _PREFIX_LENGTHS:
        yield tokens.prefix_hashes(length) ^ next(salts)
    yield tokens.suffix_hashes(_SUFFIX_LENGTH) ^ next(salts)
    yield np.roll(word_hashes, 1) * tokens.follows ^ next(salts)
    yield np.roll(word_hashes * tokens.follows, -1) ^ next(salts)


def _select_cue_features(features: Iterable[np.ndarray]) -> np.ndarray:
    return np.stack(list(islice(features, 1 + len(_PREFIX_LENGTHS))))


def _document_features(marginals: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Build each text's features: intercept, peak sliding-window toxicity and toxicity density.

    The window keeps scattered low-confidence words from accumulating in long texts, while a single
    toxic passage still counts in full. Marginals are squared to downweight low probabilities.
    """
    weights = marginals**2
    num_texts = len(tokens.counts)
    prefix_sums = np.concatenate([[0.0], np.cumsum(weights)])
    starts = np.maximum(
        np.arange(len(tokens)) + 1 - _PASSAGE_WORDS, tokens.bounds[tokens.owners]
    )
    max_window_sums = np.zeros(num_texts)
    np.maximum.at(max_window_sums, tokens.owners, prefix_sums[1:] - prefix_sums[starts])
    density = np.bincount(tokens.owners, weights, num_texts) / np.maximum(
        tokens.counts, 1
    )
    return np.column_stack(
        [np.ones(num_texts), np.log1p(max_window_sums), np.sqrt(density)]
    )


def _is_novel(texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts in which at least half of the shingles occur in no earlier text.

    Without this filter, every rare word in a heavily duplicated toxic document would look toxic.
    """
    shingles = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, int)]
    for chunk in text_chunks(texts):
        hashes, offsets = Tokens(chunk.to_pylist()).shingles(3)
        shingle_sets = [
            np.unique(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])
        ]
        shingles += shingle_sets
        sizes.append(np.array([len(shingle_set) for shingle_set in shingle_sets]))
    sizes = np.concatenate(sizes)
    first_occurrences = np.unique(np.concatenate(shingles), return_index=True)[1]
    text_indices = np.searchsorted(np.cumsum(sizes), first_occurrences, side="right")
    return 2 * np.bincount(text_indices, minlength=len(sizes)) >= sizes


def _find_cues(texts: pa.Array, labels: np.ndarray) -> HashIndex:
    """Find the words and prefixes that are significantly overrepresented in toxic documents."""
    candidates, toxic_counts = np.unique(
        _cues_by_text(texts.filter(labels == 1)), return_counts=True
    )
    index = HashIndex(candidates)
    clean_counts = np.zeros(len(candidates) + 1)
    for chunk in text_chunks(texts.filter(labels == 0), 1 << 21):
        clean_counts += np.bincount(
            index.numbers(_cues_by_text(chunk)), minlength=len(clean_counts)
        )
    if not toxic_counts.sum() or not clean_counts.sum():
        return HashIndex(candidates[:0])

    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    clean_counts = clean_counts[:-1]
    totals = toxic_counts + clean_counts
    log_likelihood_ratio = toxic_counts * np.log(toxic_counts / (totals * base_rate))
    log_likelihood_ratio += clean_counts * np.log(
        clean_counts.clip(1) / (totals * (1 - base_rate))
    )
    # Multiple-testing correction: allow about one false positive among cues at least as frequent.
    num_tests = len(totals) - np.searchsorted(np.sort(totals), totals)
    meets_rate_ratio = (
        toxic_counts * (1 - base_rate) >= _MIN_RATE_RATIO * clean_counts * base_rate
    )
    return HashIndex(
        candidates[meets_rate_ratio & (log_likelihood_ratio >= np.log(num_tests) + 1)]
    )


def _cues_by_text(texts: pa.Array) -> np.ndarray:
    """Return the candidate cues of each text's distinct words, so repeated words count once."""
    candidates = [np.empty(0, np.uint64)]
    for chunk in text_chunks(texts):
        tokens = Tokens(chunk.to_pylist())
        cues = _select_cue_features(_extract_features(tokens))
        unique_indices = np.unique(
            cues[0] + tokens.owners.astype(np.uint64), return_index=True
        )[1]
        candidates.append(cues[:, unique_indices].ravel())
    return np.concatenate(candidates)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, row_weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method, with a small L2 penalty to keep weights finite on separable data."""
    l2_penalty = 0.1
    prior = np.zeros(features.shape[1])
    # With no training data, default to predicting clean.
    prior[0] = -2.0
    weights = np.zeros_like(prior)
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (row_weights * (predicted - labels)) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * (row_weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        weights -= step / max(1.0, np.abs(step).max() / 2)
    return weights
