"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardstar.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    ragged_indices,
    run_start_mask,
    mix_bits,
)

# A word is a run of any characters other than ASCII whitespace.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as spans of a UTF-8 buffer with ASCII letters lowercased.

    Attributes:
        data: The concatenated texts, each followed by a space.
        text_starts: Start offset of each text in ``data``.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = _is_not_space,
    ) -> "Words":
        """Split texts into runs of bytes for which ``is_word_byte`` is true."""
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        data, text_starts = flatten_bytes(
            pc.binary_join_element_wise(lowercased, "", " ")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        padded = np.pad(self.data, (0, 8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) // 8
        word_idx, chunk_idx = ragged_indices(chunk_counts)
        chunk_starts = self.starts[word_idx] + 8 * chunk_idx
        remaining_bytes = self.ends[word_idx] - chunk_starts
        chunks = (
            uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        chunk_hashes = mix_bits(
            chunks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER
        )
        return np.diff(
            np.cumsum(chunk_hashes)[lengths_to_offsets(chunk_counts)[1:] - 1],
            prepend=np.uint64(0),
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``size``-word shingle, in order, and each text's offset.

        A text shorter than ``size`` has one shingle of all its words. A text with no words has none.
        """
        counts = self.counts
        padded_hashes = np.insert(self.hashes(), np.repeat(self.offsets[1:], size), 0)
        rolling_hashes = np.zeros(len(padded_hashes) - size + 1, np.uint64)
        for step in range(size):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
        shingle_counts = np.maximum(counts - size + 1, counts > 0)
        text_idx, shingle_idx = ragged_indices(shingle_counts)
        return mix_bits(
            rolling_hashes[self.offsets[text_idx] + size * text_idx + shingle_idx]
        ), lengths_to_offsets(shingle_counts)

    def distinct_shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingles, their occurrence counts, and the text's offset."""
        shingles, offsets = self.shingles(size)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        run_starts = np.flatnonzero(run_start_mask(shingles, text_idx))
        counts = np.diff(run_starts, append=len(shingles))
        return shingles[run_starts], counts, np.searchsorted(run_starts, offsets)
