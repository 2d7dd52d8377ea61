"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and the longest subsequence of them with the
    same order on both sides is kept. Anchors are extended over adjacent matching words. Each remaining gap is then
    aligned independently, since more words are unique within a smaller range.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, tmpl_gap = gaps.pop()
        while (
            text_gap
            and tmpl_gap
            and text_gap.start
            and text[text_gap[0]] == template[tmpl_gap[0]]
        ):
            pairs.append((text_gap[0], tmpl_gap[0]))
            text_gap, tmpl_gap = text_gap[1:], tmpl_gap[1:]
        while (
            text_gap
            and tmpl_gap
            and text_gap.stop < len(text)
            and text[text_gap[-1]] == template[tmpl_gap[-1]]
        ):
            pairs.append((text_gap[-1], tmpl_gap[-1]))
            text_gap, tmpl_gap = text_gap[:-1], tmpl_gap[:-1]
        if (
            text_gap
            and tmpl_gap
            and (
                anchors := _find_anchors(
                    _word_positions(text, text_gap), _word_positions(template, tmpl_gap)
                )
            )
        ):
            pairs += anchors
            bounds = [
                (text_gap.start - 1, tmpl_gap.start - 1),
                *anchors,
                (text_gap.stop, tmpl_gap.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)


def _word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for pos in span:
        positions[words[pos]].append(pos)
    return positions


def _find_anchors(
    text_positions: dict[Hashable, list[int]], tmpl_positions: dict[Hashable, list[int]]
) -> list[Pair]:
    """Return anchor pairs from the words that are unique on both sides.

    If there are none, as in a notice that appears twice, fall back to the first occurrence of the rarest shared word.
    """
    shared = [
        (positions, tmpl_positions[word])
        for word, positions in text_positions.items()
        if word in tmpl_positions
    ]
    if unique := [
        (in_text[0], in_tmpl[0])
        for in_text, in_tmpl in shared
        if len(in_text) == len(in_tmpl) == 1
    ]:
        return longest_increasing_subsequence(unique)
    rarest = sorted(
        shared, key=lambda positions: len(positions[0]) + len(positions[1])
    )[:1]
    return [(in_text[0], in_tmpl[0]) for in_text, in_tmpl in rarest]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of `pairs` with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
