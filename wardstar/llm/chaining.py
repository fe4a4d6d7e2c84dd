"""Find the passages shared by two texts by chaining their seed matches and aligning the chains."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

# Gap penalty per word that a chain skips in either text. A matched word scores 1.
_GAP_COST = 0.25

# A gap that needs more edits than this ends a passage.
_MAX_GAP_EDITS = 24

# Stop extending an alignment after this many additional edits without improvement.
_EXTENSION_PATIENCE = 3


class ExactMatch(NamedTuple):
    """A run of words identical in both texts, given by its start offset in each and its length."""

    at: int
    source_at: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end offset in the text."""
        return self.at + self.length

    @property
    def source_end(self) -> int:
        """The exclusive end offset in the source."""
        return self.source_at + self.length


class Alignment(NamedTuple):
    """A span of words and the number of edits that turn it into a span of the source."""

    start: int
    end: int
    edits: int


def merge_seeds(seeds: Sequence[tuple[int, int]], seed_words: int) -> list[ExactMatch]:
    """Merge overlapping or adjacent seeds on the same diagonal into matches, in text order."""
    merged = []
    for start, source_start in sorted(
        seeds, key=lambda seed: (seed[0] - seed[1], seed[0])
    ):
        if (
            merged
            and merged[-1][0] - merged[-1][1] == start - source_start
            and start <= merged[-1][2]
        ):
            merged[-1][2] = start + seed_words
        else:
            merged.append([start, source_start, start + seed_words])
    return sorted(
        ExactMatch(start, source_start, end - start)
        for start, source_start, end in merged
    )


def score_chains(matches: Sequence[ExactMatch]) -> list[tuple[float, int]]:
    """Return the score of the best chain ending at each match, and its predecessor's index or -1.

    The gap penalty decomposes into one term per endpoint. A sweep over the text therefore needs
    only the best completed match up to a given source offset, a prefix maximum that a Fenwick tree
    finds in logarithmic time.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = [(float("-inf"), -1)] * (len(source_ends) + 1)
    pending = sorted(range(len(matches)), key=lambda idx: -matches[idx].end)
    scores = []
    for match in matches:
        while (completed := matches[pending[-1]]).end <= match.at:
            idx = pending.pop()
            candidate = (
                scores[idx][0] + _GAP_COST * (completed.end + completed.source_end),
                idx,
            )
            pos = bisect_right(source_ends, completed.source_end)
            while pos < len(tree):
                tree[pos] = max(tree[pos], candidate)
                pos += pos & -pos
        best = tree[0]
        pos = bisect_right(source_ends, match.source_at)
        while pos:
            best = max(best, tree[pos])
            pos -= pos & -pos
        gain = best[0] - _GAP_COST * (match.at + match.source_at)
        scores.append(
            (match.length + gain, best[1]) if gain > 0 else (match.length, -1)
        )
    return scores


def build_chains(matches: Sequence[ExactMatch]) -> Iterator[list[ExactMatch]]:
    """Partition matches into collinear chains, yielding the highest-scoring chain first."""
    scores, visited = score_chains(matches), {-1}
    for idx in sorted(range(len(matches)), key=lambda idx: -scores[idx][0]):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(matches[idx])
            idx = scores[idx][1]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[ExactMatch],
    words: list,
    source: list,
    min_identity: float,
    reach: int,
) -> Iterator[Alignment]:
    """Align the gaps in a chain and extend each end by up to ``reach`` words.

    A chain below ``min_identity`` is split at the gap with the most edits, so that its well-aligned
    segments are still reported.
    """
    gap_edits = [
        _edit_distance(
            words[left.end : right.at], source[left.source_end : right.source_at]
        )
        for left, right in pairwise(chain)
    ]
    segments = [(0, len(chain) - 1)]
    while segments:
        first, last = segments.pop()
        head, tail = chain[first], chain[last]
        before = words[max(head.at - reach, 0) : head.at]
        source_before = source[max(head.source_at - reach, 0) : head.source_at]
        left_len, left_edits = _extend_alignment(
            before[::-1], source_before[::-1], min_identity
        )
        after = words[tail.end : tail.end + reach]
        source_after = source[tail.source_end : tail.source_end + reach]
        right_len, right_edits = _extend_alignment(after, source_after, min_identity)
        edits = left_edits + sum(gap_edits[first:last]) + right_edits
        start = head.at - left_len
        end = tail.end + right_len
        if end - start - edits >= min_identity * (end - start):
            yield Alignment(start, end, edits)
        else:
            middle = (first + last) / 2
            *_, worst_gap = max(
                (gap_edits[i], -abs(i - middle), i) for i in range(first, last)
            )
            segments += [(first, worst_gap), (worst_gap + 1, last)]


def _edit_distance(words: list, source: list) -> float:
    diagonal = len(words) - len(source)
    if abs(diagonal) <= _MAX_GAP_EDITS:
        for edits, front in enumerate(
            islice(_wavefronts(words, source), _MAX_GAP_EDITS + 1)
        ):
            if front.get(diagonal) == len(words):
                return edits
    return float("inf")


def _extend_alignment(
    words: list, source: list, min_identity: float
) -> tuple[int, int]:
    """Return the length and edit count of the best prefix alignment.

    Further edits are accepted only if the words they add have an identity above ``min_identity``.
    """
    fronts = _wavefronts(words, source)
    length, edits = next(fronts)[0], 0
    # Fast path: offsetting an edit takes at least two consecutive matching words, and usually
    # there are none nearby.
    lookahead = slice(length, length + 2 * _EXTENSION_PATIENCE + 1)
    if set(pairwise(words[lookahead])).isdisjoint(pairwise(source[lookahead])):
        return length, edits
    for candidate_edits, front in enumerate(fronts, 1):
        furthest = max(front.values())
        if (furthest - length) * (1 - min_identity) > candidate_edits - edits:
            length, edits = furthest, candidate_edits
        elif candidate_edits == edits + _EXTENSION_PATIENCE:
            break
    return length, edits


def _wavefronts(words: list, source: list) -> Iterator[dict[int, int]]:
    """Yield the furthest offset reachable on each diagonal for each edit count, starting at 0."""
    starts = {0: 0}
    size = len(words)
    source_size = len(source)
    while starts:
        front = {}
        for diag, pos in starts.items():
            limit = min(size, source_size + diag)
            while pos < limit and words[pos] == source[pos - diag]:
                pos += 1
            front[diag] = pos
        yield front
        starts = {}
        for diag, pos in front.items():
            for new_diag, new_pos in (
                (diag, pos + 1),
                (diag + 1, pos + 1),
                (diag - 1, pos),
            ):
                if (
                    starts.get(new_diag, -1) < new_pos <= size
                    and new_pos - new_diag <= source_size
                ):
                    starts[new_diag] = new_pos
