"""Segment text into subword pieces with a Viterbi search in the max-plus semiring.

In a unigram model, a path's score is the sum of its piece scores. Byte-pair encoding (BPE) has no
such scores, but its segmentation is the only one in which every pair of adjacent pieces, encoded in
isolation, yields the same two pieces. Scoring a transition 0 if that holds and negative infinity
otherwise lets the same search reproduce the BPE result exactly.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

# The piece covering the last character before a boundary, as (start, end) offsets from it.
type State = tuple[int, int]

# Sparse matrix of best scores from the states at one boundary to reachable states at a later one.
type Transfer = dict[tuple[State, State], float]

# The state at the start of a text.
START_STATE: State = (0, 0)

# A Unicode noncharacter, which no piece contains.
_SEPARATOR = "￿"

# A unigram model scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10

_PAIR_CACHE_SIZE = 2**20


class Lattice:
    """The pieces of a vocabulary and their scores. Any single character is also a valid piece."""

    def __init__(self, scores: Mapping[str, float], byte_pair: bool):
        self._scores, self._byte_pair = scores, byte_pair
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._neighbours = {a + b for piece in scores for a, b in pairwise(piece)}
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self._room = _PAIR_CACHE_SIZE
        self.longest = max(map(len, scores))

    def segment(self, text: str) -> list[str]:
        """Return the pieces on the best path, found by backtracking from the end of the text."""
        best = self._sweep(text, 0, "")
        pieces = []
        end = len(text)
        while end:
            pieces.append(best[end][1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def transfer(self, before: str, chunk: str, after: str) -> Transfer:
        """Return a chunk's transfer matrix, up to an additive constant.

        ``before`` and ``after`` provide ``longest`` characters of context. Every path must split
        between two characters that are not adjacent in any piece. The text between the first and
        last such split adds the same score to every entry, so it is skipped.
        """
        positions = range(1, len(chunk))
        first_split, last_split = (
            next(
                (
                    pos
                    for pos in order
                    if chunk[pos - 1 : pos + 1] not in self._neighbours
                ),
                0,
            )
            for order in (positions, reversed(positions))
        )
        if first_split < last_split:
            chunk = chunk[:first_split] + _SEPARATOR + chunk[last_split:]
        text = before + chunk + after
        left = len(before)
        right = len(before) + len(chunk)
        matrix = {}
        for start, end in self._pieces_over(text, left) if before else [START_STATE]:
            entry_state = (start - left, end - left)
            best = self._sweep(text, end, text[start:end])
            for exit_end in range(right, len(text) + 1):
                if (
                    best[exit_end]
                    and (exit_start := exit_end - len(best[exit_end][1])) < right
                ):
                    matrix[entry_state, (exit_start - right, exit_end - right)] = best[
                        exit_end
                    ][0]
        return matrix

    def _pieces_over(self, text: str, boundary: int) -> list[tuple[int, int]]:
        return [
            (start, end)
            for start in range(boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self._scores
        ]

    def _sweep(
        self, text: str, first: int, entry_piece: str
    ) -> list[tuple[float, str] | None]:
        """Return the best score and last piece at each offset, continuing from ``entry_piece``."""
        scores = self._scores
        prefixes = self._prefixes
        byte_pair = self._byte_pair
        best = [None] * (len(text) + 1)
        best[first] = 0.0, entry_piece
        for start in range(first, len(text)):
            if best[start] is None:
                continue
            path_score, prev_piece = best[start]
            pair_cache = self._may_follow[prev_piece]
            for end in range(start + 1, len(text) + 1):
                piece = text[start:end]
                if piece in scores or end - start == 1:
                    if not byte_pair:
                        candidate_score = path_score + scores.get(piece, self._unknown)
                        if best[end] is None or candidate_score > best[end][0]:
                            best[end] = candidate_score, piece
                    elif best[end] is None:
                        allowed = pair_cache.get(piece)
                        if allowed or (
                            allowed is None and self._stay_apart(prev_piece, piece)
                        ):
                            best[end] = path_score, piece
                if piece not in prefixes:
                    break
        return best

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as these two pieces, and cache the result."""
        parts = list(left + right)
        while len(parts) > 1:
            merge_scores = [
                self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            idx = merge_scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        is_valid_pair = parts == ([left, right] if left else [right])
        if self._room:
            self._may_follow[left][sys.intern(right)] = is_valid_pair
            self._room -= 1
        return is_valid_pair


def product(first: Transfer, second: Transfer) -> Transfer:
    """Return the max-plus product of two adjacent spans' transfer matrices. This is associative."""
    successors, result = {}, {}
    for (middle, end), score in second.items():
        successors.setdefault(middle, []).append((end, score))
    for (start, middle), score in first.items():
        for end, next_score in successors.get(middle, ()):
            result[start, end] = max(
                score + next_score, result.get((start, end), -math.inf)
            )
    return result


def find_boundary_states(matrices: Sequence[Transfer]) -> list[State]:
    """Return the best path's state before each chunk of a text, followed by its final state.

    A tree reduction multiplies adjacent matrices until one remains. A top-down pass then uses the
    start and end states of each product to recover the state between its two factors.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        products = map(product, level[::2], level[1::2])
        levels.append([*products, *level[len(level) // 2 * 2 :]])
    (root,) = levels.pop()
    states = list(max(root, key=root.get))
    for level in reversed(levels):
        level_states = []
        for i, (start, end) in enumerate(pairwise(states)):
            level_states.append(start)
            if 2 * i + 1 < len(level):
                level_states.append(
                    _best_middle_state(start, *level[2 * i : 2 * i + 2], end)
                )
        states = [*level_states, states[-1]]
    return states


def _best_middle_state(
    start: State, first: Transfer, second: Transfer, end: State
) -> State:
    return max(
        (score + second[middle, end], middle)
        for (from_state, middle), score in first.items()
        if from_state == start and (middle, end) in second
    )[1]
