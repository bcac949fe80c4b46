"""Align two word sequences using the patience diff algorithm.

Words that occur exactly once in both sequences are reliable anchors. The longest chain of anchors
in the same order on both sides is matched first. Each gap between anchors is then aligned the same
way, since words that repeat in the full sequence may be unique within a gap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words, increasing in both the text and the template."""
    pairs: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_lo, template_lo), (text_hi, template_hi) = gaps.pop()
        # Extend matches outward from the anchors. The text boundaries do not count as anchors.
        while text_lo >= 0 and text_lo + 1 < text_hi and template_lo + 1 < template_hi:
            if text[text_lo + 1] != template[template_lo + 1]:
                break
            text_lo, template_lo = text_lo + 1, template_lo + 1
            pairs.append((text_lo, template_lo))
        while (
            text_hi < len(text)
            and text_lo + 1 < text_hi
            and template_lo + 1 < template_hi
        ):
            if text[text_hi - 1] != template[template_hi - 1]:
                break
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            pairs.append((text_hi, template_hi))
        chain = longest_increasing(
            _anchors(
                text[text_lo + 1 : text_hi], template[template_lo + 1 : template_hi]
            )
        )
        if anchors := [(text_lo + 1 + i, template_lo + 1 + j) for i, j in chain]:
            pairs += anchors
            gaps += pairwise([(text_lo, template_lo), *anchors, (text_hi, template_hi)])
    return sorted(pairs)


def _anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Match words unique on both sides, or else the first occurrence of the rarest shared word."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    template_positions = {word: j for j, word in reversed(list(enumerate(template)))}
    common = [(i, word) for i, word in enumerate(text) if word in template_positions]
    unique = [
        (i, word)
        for i, word in common
        if text_counts[word] == template_counts[word] == 1
    ]
    if common and not unique:
        unique = [
            min(
                common,
                key=lambda entry: text_counts[entry[1]] * template_counts[entry[1]],
            )
        ]
    return [(i, template_positions[word]) for i, word in unique]


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest increasing subsequence by second element, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, position) in enumerate(pairs):
        pile = bisect_left(pile_tops, position, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    chain = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        chain.append(pairs[index])
        index = predecessors[index]
    return chain[::-1]
