"""Patience diff: align two sequences on items that occur exactly once in each, then align the gaps between them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise


def align(left: Sequence[int], right: Sequence[int]) -> dict[int, int]:
    """Map each aligned index in ``left`` to the matching index in ``right``. The alignment preserves order."""
    alignment: dict[int, int] = {}
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        start, end, right_start, right_end = gaps.pop()
        if start == end or right_start == right_end:
            continue
        if anchors := _longest_increasing_subsequence(
            _unique_pairs(left, range(start, end), right, range(right_start, right_end))
        ):
            alignment.update(anchors)
            bounds = [(start - 1, right_start - 1), *anchors, (end, right_end)]
            gaps += [
                _match_prefix_and_suffix(left, right, alignment, a + 1, b, c + 1, d)
                for (a, c), (b, d) in pairwise(bounds)
            ]
        else:
            _match_prefix_and_suffix(
                left, right, alignment, start, end, right_start, right_end
            )
    return alignment


def common_blocks(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Return the start and end of each block in ``left`` that matches a block in ``right``.

    A diff preserves order and matches each item once, so it reports moved or duplicated blocks as insertions.
    To include those blocks, unaligned items are also matched against their first occurrence in ``right``.
    """
    alignment = align(left, right)
    first_positions = {item: pos for pos, item in reversed(list(enumerate(right)))}
    blocks, end_by_shift = [], {}
    for pos, item in enumerate(left):
        if (
            item not in first_positions
            or pos not in alignment
            and blocks
            and pos < blocks[-1][1]
        ):
            continue
        shift = alignment.get(pos, first_positions[item]) - pos
        if pos >= end_by_shift.get(shift, 0):
            start, end = pos, pos + 1
            while (
                min(start, start + shift) > 0
                and left[start - 1] == right[start - 1 + shift]
            ):
                start -= 1
            while (
                end < min(len(left), len(right) - shift)
                and left[end] == right[end + shift]
            ):
                end += 1
            blocks.append((start, end))
            end_by_shift[shift] = end
    return blocks


def _match_prefix_and_suffix(
    left: Sequence[int], right: Sequence[int], alignment: dict[int, int], *gap: int
) -> tuple[int, int, int, int]:
    """Add a gap's common prefix and suffix to ``alignment`` and return the remaining gap."""
    start, end, right_start, right_end = gap
    while start < end and right_start < right_end and left[start] == right[right_start]:
        alignment[start] = right_start
        start, right_start = start + 1, right_start + 1
    while (
        start < end
        and right_start < right_end
        and left[end - 1] == right[right_end - 1]
    ):
        end, right_end = end - 1, right_end - 1
        alignment[end] = right_end
    return start, end, right_start, right_end


def _unique_pairs(
    left: Sequence[int], left_range: range, right: Sequence[int], right_range: range
) -> list[tuple[int, int]]:
    """Return the index pairs of items that occur exactly once in each range, ordered by left index."""
    left_positions = _unique_positions(left, left_range)
    right_positions = _unique_positions(right, right_range)
    pairs = ((pos, right_positions.get(item)) for item, pos in left_positions.items())
    return [pair for pair in pairs if None not in pair]


def _unique_positions(
    items: Sequence[int], index_range: range
) -> dict[int, int | None]:
    positions: dict[int, int | None] = {}
    for pos in index_range:
        positions[items[pos]] = None if items[pos] in positions else pos
    return positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
