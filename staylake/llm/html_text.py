"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block by its length, link density, stop-word density and markup. The
second pass resolves ambiguous blocks from the labels of their nearest classified neighbours.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.batches import map_texts
from staylake.llm.html_article import detect_article_blocks
from staylake.llm.html_blocks import HEADINGS, Block, split_blocks
from staylake.llm.stop_words import STOP_WORDS
from staylake.schemas import TEXT

# GOOD and BAD are final. LIKELY (prose-like) and SHORT (not prose-like) are resolved by context.
# FURNITURE is boilerplate, which is dropped without affecting its neighbours.
GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"
FURNITURE = "furniture"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.5
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column holding the article, one line per block.

    Null or empty pages and pages without an article produce empty text. Malformed HTML is parsed on
    a best-effort basis, with no limit on length or nesting depth. Rows are processed independently,
    so duplicates are preserved and empty input produces empty output. An existing ``text`` column
    is overwritten; all other columns pass through unchanged, including nulls.
    """
    text = map_texts(
        lambda chunk: [main_text(html, rules) for html in chunk], TEXT, F.col("html")
    )
    return pages.withColumn("text", text).drop("html")


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = split_blocks(html)
    article_mask = detect_article_blocks(blocks, rules.max_link_density)
    labels = _classify_blocks(blocks, article_mask, rules)
    keep_mask = _classify_by_context(blocks, labels, article_mask)
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _classify_blocks(
    blocks: Sequence[Block], article_mask: Sequence[bool], rules: BlockRules
) -> list[str]:
    has_article = any(article_mask)

    def classify(block: Block, in_article: bool) -> str:
        if block.is_furniture:
            return FURNITURE if has_article else BAD
        if has_article and not in_article:
            return FURNITURE
        length = len(block.text)
        if block.link_density > rules.max_link_density:
            return SHORT if in_article and block.tag == "h1" else BAD
        if length < rules.short_length:
            return SHORT
        words = block.text.lower().split()
        stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
        if stop_density < rules.low_stop_density:
            return SHORT if in_article or block.tag == "p" else BAD
        is_prose = (
            stop_density >= rules.high_stop_density and length >= rules.long_length
        )
        return GOOD if is_prose else LIKELY

    labels = list(map(classify, blocks, article_mask))
    if not has_article and GOOD not in labels and LIKELY in labels:
        likely_indices = (i for i, label in enumerate(labels) if label == LIKELY)
        labels[max(likely_indices, key=lambda i: len(blocks[i].text))] = GOOD
    return labels


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[str], article_mask: Sequence[bool]
) -> Iterator[bool]:
    """Yield whether to keep each block, resolving ambiguous blocks from their neighbours.

    Article boundaries count as good neighbours; if there is no article, page boundaries count as
    bad ones. When the two neighbours disagree, the closer one in the DOM tree takes precedence.
    Outside an article, a good block propagates its label only to blocks in the same container and
    to a preceding heading. On a tie, only that heading and ``LIKELY`` blocks are kept.
    """
    boundary_label = GOOD if any(article_mask) else BAD
    shared_depths = [block.shared_depth for block in blocks]
    article_depth = min(list(compress(shared_depths, article_mask))[1:], default=0)
    before = _nearest_classified_neighbours(
        zip(blocks, labels, shared_depths), boundary_label
    )
    reversed_entries = reversed(list(zip(blocks, labels, [*shared_depths[1:], 0])))
    after = reversed(
        list(_nearest_classified_neighbours(reversed_entries, boundary_label))
    )

    for block, label, in_article, left, right in zip(
        blocks, labels, article_mask, before, after
    ):
        if label not in (LIKELY, SHORT):
            yield label == GOOD
        elif left.label == right.label:
            yield left.label == GOOD
        else:
            good, bad = (left, right) if left.label == GOOD else (right, left)
            if in_article:
                yield max(
                    good.nearness, article_depth
                ) >= bad.nearness or block.tag == "p"
            elif good is right and block.tag in HEADINGS:
                yield good.nearness >= bad.nearness
            else:
                prefer_good = good.nearness + (label == LIKELY) > bad.nearness
                yield prefer_good and good.nearness >= good.container_depth


@dataclass(frozen=True, slots=True)
class _Neighbour:
    """A block's classified neighbour. ``nearness`` is the depth of their lowest common ancestor."""

    label: str
    nearness: float
    container_depth: int


def _nearest_classified_neighbours(
    entries: Iterable[tuple[Block, str, int]], boundary_label: str
) -> Iterator[_Neighbour]:
    last_label = boundary_label
    ancestor_depth = 0
    container_depth = 0
    for block, label, shared_depth in entries:
        ancestor_depth = min(ancestor_depth, shared_depth)
        yield _Neighbour(last_label, ancestor_depth, container_depth)
        if label in (GOOD, BAD):
            last_label = label
            ancestor_depth = inf
            container_depth = block.container_depth
