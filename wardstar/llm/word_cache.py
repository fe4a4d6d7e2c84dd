"""Tokenize texts word by word, caching the token ids of each distinct word."""

import os
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardstar.llm.arrays import to_binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 32 * 2**20


def tokenizer_file_path(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def pack_ids(id_lists: Iterable[Sequence[int]]) -> pa.Array:
    """Pack each list of token ids into a binary value of little-endian uint32s."""
    return pa.array(
        [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists], pa.large_binary()
    )


class WordCache:
    """Encodes texts by concatenating the cached token ids of their words.

    Frequent words tend to appear early, so the cache fills once and never evicts. Its index is
    rebuilt on every call, so pass several megabytes of text at a time to amortize the cost.

    Args:
        find_boundaries: Maps text bytes to a mask that is true where the next byte starts a word.
            No token may span a boundary or depend on text beyond it.
        encode_words: Returns the packed token ids for each word in an array.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
    ):
        self._may_cut = find_boundaries
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, text_starts = flatten_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self._may_cut(data)
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)
        words = pc.dictionary_encode(to_binary_array(data, word_starts))
        packed_ids, offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        text_offsets = offsets[np.searchsorted(word_starts, text_starts)]
        return packed_ids.view(TOKEN_ID_DTYPE), text_offsets // TOKEN_ID_DTYPE.itemsize

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        cached_ids = self._ids.take(pc.index_in(distinct_words, self._words))
        new_words = distinct_words.filter(cached_ids.is_null())
        new_ids = self._encode_words(new_words.cast(pa.large_string()))
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)
