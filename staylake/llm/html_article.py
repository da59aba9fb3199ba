"""Detect the main article of a web page from its semantic markup or DOM structure."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise, takewhile
from operator import or_

from staylake.llm.html_blocks import HEADINGS, Block

# Multiplier for the text length of an element that directly contains one of these headings.
_HEADING_WEIGHTS = {"h1": 4, "h2": 2}


def detect_article_blocks(
    blocks: Sequence[Block], max_link_density: float
) -> list[bool]:
    """Return whether each block is part of the article; all False if no article is detected.

    The article is the region with the highest-confidence article markup that contains the title or
    at least a third of the non-link text, which excludes teasers. Without such markup, fall back to
    the title's container, then to the element with the most direct text plus its sibling sections.
    """
    outline = _Outline(blocks, max_link_density)
    article_indices = set(
        outline.marked_part() or outline.titled_part() or outline.fullest_part()
    )
    return [i in article_indices for i in range(len(blocks))]


class _Outline:
    """Page structure in which each element is represented by the range of its block indices."""

    def __init__(self, blocks: Sequence[Block], max_link_density: float):
        self._blocks = blocks
        self._max_link_density = max_link_density
        self._sizes = [
            0 if b.is_furniture else len(b.text) - b.link_chars for b in blocks
        ]
        self._titles = [
            i for i, b in enumerate(blocks) if b.tag == "h1" and self._sizes[i]
        ]
        self._shared = [-1, *(block.shared_depth for block in blocks[1:]), -1]

    def marked_part(self) -> list[int]:
        """Return the blocks that tags or class names flag as the article.

        If they contain no title, the closest preceding title is included.
        """
        flags = reduce(or_, (block.article for block in self._blocks), 0)
        for bit in reversed(range(flags.bit_length())):
            indices = [
                i for i, block in enumerate(self._blocks) if block.article >> bit & 1
            ]
            has_title = not set(self._titles).isdisjoint(indices)
            if (
                self._is_large(indices)
                or has_title
                and sum(self._sizes[i] > 0 for i in indices) > 1
            ):
                preceding_titles = (
                    [] if has_title else [i for i in self._titles if i < indices[0]]
                )
                return preceding_titles[-1:] + indices
        return []

    def titled_part(self) -> Sequence[int]:
        if self._titles and (depth := self._blocks[self._titles[-1]].container_depth):
            container = self._element(self._titles[-1], depth)
            if self._is_large(container):
                return self._without_last_boxes(container, depth)
        return []

    def fullest_part(self) -> Sequence[int]:
        score, depth, first_block = self._fullest_element()
        if not score or len(body := self._element(first_block, depth)) == len(
            self._blocks
        ):
            return []
        parent_depth = max(self._shared[body.start], self._shared[body.stop])
        siblings = self._children(
            self._element(first_block, parent_depth), parent_depth
        )
        position = siblings.index(body)
        before = self._sections(reversed(siblings[:position])) or [body]
        after = self._sections(siblings[position + 1 :]) or [
            self._without_last_boxes(body, depth)
        ]
        indices = range(before[-1].start, after[-1].stop)
        return (
            indices
            if self._is_large([i for i in indices if i not in body], score)
            else []
        )

    def _fullest_element(self) -> tuple[int, int, int]:
        """Return (score, depth, first direct block) for the highest-scoring element.

        The score is the heading-weighted length of an element's direct text. Each block is assigned
        to the innermost element that it shares with a neighbour, so single-block wrappers are
        ignored.
        """
        text_sizes, weights, stack = Counter(), {}, []
        for i, block in enumerate(self._blocks):
            while stack and stack[-1][0] > self._shared[i]:
                stack.pop()
            depth = max(self._shared[i : i + 2])
            if not stack or stack[-1][0] < depth:
                stack.append((depth, i))
            key = stack[-1]
            text_sizes[key] += self._sizes[i]
            weights[key] = max(weights.get(key, 1), _HEADING_WEIGHTS.get(block.tag, 1))
        return max(
            ((size * weights[key], *key) for key, size in text_sizes.items()),
            default=(0, 0, 0),
        )

    def _sections(self, siblings: Iterable[range]) -> list[range]:
        """Return the headings and multi-block elements before the first link-heavy sibling."""
        leading = takewhile(lambda elem: not self._is_box(elem), siblings)
        return [
            elem
            for elem in leading
            if len(elem) > 1 or self._blocks[elem[0]].tag in HEADINGS
        ]

    def _without_last_boxes(self, element: range, depth: int) -> range:
        children, (_, _, body_block) = (
            self._children(element, depth),
            self._fullest_element(),
        )
        while (
            len(children) > 1
            and self._is_box(children[-1])
            and body_block not in children[-1]
        ):
            children.pop()
        return range(element.start, children[-1].stop)

    def _is_box(self, element: range) -> bool:
        """Return whether the element has multiple blocks and at least a quarter are link-heavy.

        This is typical of menus, sidebars and reader comments.
        """
        link_blocks = sum(
            self._blocks[i].link_density > self._max_link_density for i in element
        )
        return 4 * link_blocks >= len(element) > 1

    def _is_large(self, indices: Sequence[int], extra_size: int = 0) -> bool:
        return (
            3 * (sum(self._sizes[i] for i in indices) + extra_size)
            >= sum(self._sizes)
            > 0
        )

    def _element(self, index: int, depth: int) -> range:
        bounds = [
            i
            for i, shared_depth in enumerate(self._shared)
            if shared_depth < max(depth, 0)
        ]
        return range(
            max(i for i in bounds if i <= index), min(i for i in bounds if i > index)
        )

    def _children(self, element: range, depth: int) -> list[range]:
        bounds = [i for i in element if self._shared[i] <= depth]
        return [range(start, stop) for start, stop in pairwise([*bounds, element.stop])]
