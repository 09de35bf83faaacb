"""Patience diff: aligns two sequences using the items that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import groupby

type Match = tuple[int, int]
type Span = tuple[int, int]


def _longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence of `matches` with increasing right positions, using patience sorting.

    `matches` must be sorted by left position.
    """
    tails: list[int] = []
    tail_indices: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, position) in enumerate(matches):
        pile = bisect_left(tails, position)
        predecessors.append(tail_indices[pile - 1] if pile else None)
        tails[pile : pile + 1], tail_indices[pile : pile + 1] = [position], [index]
    subsequence = []
    index = tail_indices[-1] if tail_indices else None
    while index is not None:
        subsequence.append(matches[index])
        index = predecessors[index]
    return subsequence[::-1]


class Indexed(tuple):
    """A sequence with an index of item positions, so that alignment cost depends only on the other side's length."""

    def __init__(self, _: Iterable[Hashable]):
        self._positions = defaultdict(list)
        for position, item in enumerate(self):
            self._positions[item].append(position)

    def only_position(self, item: Hashable, start: int, stop: int) -> int | None:
        """Return the position of `item` if it occurs exactly once in [`start`, `stop`), otherwise None."""
        positions = self._positions.get(item, ())
        first = bisect_left(positions, start)
        return (
            positions[first]
            if bisect_left(positions, stop, first) == first + 1
            else None
        )

    def count_shared(self, other: "Indexed") -> int:
        """Count the positions whose item also occurs in `other`."""
        return sum(
            len(self._positions[item])
            for item in self._positions.keys() & other._positions.keys()
        )


def _unique_matches(
    left: Indexed, right: Indexed, left_span: Span, right_span: Span
) -> list[Match]:
    """Match items that occur exactly once in each span, sorted by left position. Only the shorter span is scanned."""
    shorter, span = min(
        (left, left_span), (right, right_span), key=lambda side: len(range(*side[1]))
    )
    items = shorter[slice(*span)]
    candidates = (
        (left.only_position(item, *left_span), right.only_position(item, *right_span))
        for item in items
    )
    return sorted(match for match in candidates if None not in match)


def align(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    spans: tuple[Span, Span] | None = None,
) -> list[Match]:
    """Return the (left, right) positions of matched items, increasing on both sides.

    `spans` optionally restricts the alignment to one range of each sequence. Pass a sequence as `Indexed` if it is
    aligned repeatedly.
    """
    left, right = (
        side if isinstance(side, Indexed) else Indexed(side) for side in (left, right)
    )
    left_span, right_span = spans or ((0, len(left)), (0, len(right)))
    matches, gaps = [], [(*left_span, *right_span)]
    while gaps:
        left_start, left_stop, right_start, right_stop = gaps.pop()
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_stop
            and right_start < right_stop
            and left[left_stop - 1] == right[right_stop - 1]
        ):
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            matches.append((left_stop, right_stop))

        anchors = _longest_increasing_subsequence(
            _unique_matches(
                left, right, (left_start, left_stop), (right_start, right_stop)
            )
        )
        matches += anchors
        if anchors:
            for left_anchor, right_anchor in [*anchors, (left_stop, right_stop)]:
                if left_start < left_anchor and right_start < right_anchor:
                    gaps.append((left_start, left_anchor, right_start, right_anchor))
                left_start = left_anchor + 1
                right_start = right_anchor + 1
    return sorted(matches)


def find_matching_blocks(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    spans: tuple[Span, Span] | None = None,
) -> Iterator[list[int]]:
    """Yield the positions in `right` of each block of aligned items that is contiguous in both sequences."""
    indexed_matches = enumerate(align(left, right, spans))
    for _, block in groupby(
        indexed_matches,
        key=lambda match: [position - match[0] for position in match[1]],
    ):
        yield [right_position for _, (_, right_position) in block]
