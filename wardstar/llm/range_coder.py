"""An adaptive context-mixing range coder for blocks of token ids.

A block's ids are split into contiguous runs, one per lane. Each lane is a separate range coder, and
all lanes advance in lockstep so that NumPy can vectorize each step. The lanes share one model that
is reset for every block, so blocks can be decoded independently.

Block layout: header, alphabet (the distinct ids), number of 32-bit digits per lane, the digits, and
a CRC-32 of all preceding bytes. The header stores the CRC-32 of the ids. Numbers are little-endian.
"""

import struct
import zlib

import numpy as np

from wardstar.llm.arrays import lengths_to_offsets
from wardstar.llm.word_cache import TOKEN_ID_DTYPE

MAX_ID = 2**21 - 1

# Header fields: magic bytes, number of ids, checksum of the ids, and alphabet size in bytes.
_HEADER, _MAGIC = struct.Struct("<4sQII"), b"WTB2"

_STEPS, _REBUILD_STEPS = 512, 64
_WEIGHT_BITS = 8
_PAIR_SLOT_BITS = 16

# A table entry packs the predicted symbol above a 3-bit saturating confidence counter.
_CONFIDENCE_BITS, _SUREST = 3, 7


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixingModel:
    """Predicts each lane's next symbol as a weighted sum of three predictions.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict the symbol that
    usually follows the previous one or two symbols. Mixing weights are learned separately for each
    combination of the two predictions' confidences and whether they agree. Integer arithmetic keeps
    the results deterministic across machines.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._table_bits = min(max(n_symbols.bit_length() + 4, 12), 22)
        self.total_bits = self._table_bits + _WEIGHT_BITS
        self._counts = np.zeros(n_symbols, np.int64)
        self._outcomes = np.ones((2 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        self._guess_tables = [
            np.zeros(size, np.int32) for size in (n_symbols, 2**_PAIR_SLOT_BITS)
        ]
        self._slots = [np.zeros(n_lanes, np.intp)] * 2
        self._last = np.zeros(n_lanes, np.int32)
        self._steps = 0
        self._rebuild()
        self._predict()

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's cumulative frequency interval."""
        index = symbols.astype(np.intp)
        start = self._weights[0] * self._starts.take(index)
        width = self._weights[0] * self._frequencies.take(index)
        for prediction, weight in zip(self._guesses, self._weights[1:]):
            start += weight * (prediction < symbols)
            width += weight * (prediction == symbols)
        return start.astype(np.uint64), width.astype(np.uint64)

    def symbol_at(self, points: np.ndarray) -> np.ndarray:
        """Invert ``interval``: subtract the order-1 and order-2 mass, then look up in order 0."""
        (order1, order2), (base, order1_weight, order2_weight) = (
            self._guesses,
            self._weights,
        )
        order1_offset = (
            points
            - base * self._starts.take(order1)
            - order2_weight * (order2 < order1)
        )
        order2_offset = (
            points
            - base * self._starts.take(order2)
            - order1_weight * (order1 <= order2)
        )
        for offset, weight in (
            (order1_offset, order1_weight),
            (order2_offset, order2_weight),
        ):
            points -= np.minimum(offset & ~(offset >> 31), weight)
        return self._owners.take((points / base).astype(np.intp))

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with the observed symbols and predict the next ones."""
        hits = [prediction == symbols for prediction in self._guesses]
        np.add.at(self._counts, symbols, 1)
        np.add.at(self._outcomes.ravel(), (self._state * 2 + hits[1]) * 2 + hits[0], 1)
        self._vote(0, symbols, hits[0])
        self._vote(1, symbols, hits[1])
        hashed = (
            self._last.view(np.uint32) * 40_503 + symbols.view(np.uint32)
        ) * 2_654_435_761
        self._slots = [
            slot.astype(np.intp) for slot in (symbols, hashed >> 32 - _PAIR_SLOT_BITS)
        ]
        self._last = symbols
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _REBUILD_STEPS == 0:
            self._rebuild()
        self._predict()

    def _vote(self, table_index: int, symbols: np.ndarray, hit: np.ndarray) -> None:
        """Raise confidence on a hit; on a miss, lower it or replace the prediction if it is 0."""
        entry, miss = self._entries[table_index], ~hit
        confidence = entry.astype(np.int8) & _SUREST
        entry += (hit & (confidence < _SUREST)).view(np.int8) - miss.view(np.int8)
        entry += ((symbols << _CONFIDENCE_BITS) - entry) * (miss & (confidence == 0))
        self._guess_tables[table_index][self._slots[table_index]] = entry

    def _predict(self) -> None:
        self._entries = [
            table.take(slot) for table, slot in zip(self._guess_tables, self._slots)
        ]
        self._guesses = [entry >> _CONFIDENCE_BITS for entry in self._entries]
        conf1, conf2 = (entry & _SUREST for entry in self._entries)
        state = (conf1 << _CONFIDENCE_BITS | conf2) * 2 + (
            self._guesses[0] == self._guesses[1]
        )
        self._state = state.astype(np.intp)
        self._weights = [
            weights.take(self._state) for weights in self._weights_by_state
        ]

    def _rebuild(self) -> None:
        counts = 4 * self._counts + 1
        free_slots = 2**self._table_bits - len(counts)
        self._frequencies = (1 + counts * free_slots // counts.sum()).astype(np.int32)
        self._starts = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._owners = np.repeat(
            np.arange(len(counts), dtype=np.int32), self._frequencies
        )
        _, only_order1, only_order2, both = self._outcomes.T
        hits = np.array([2 * only_order1 + both, 2 * only_order2 + both])
        weights = (
            hits * (2**_WEIGHT_BITS - 1) // (2 * self._outcomes.sum(1))
        ).astype(np.int32)
        base = 2**_WEIGHT_BITS - weights[0] - weights[1]
        self._weights_by_state = [base, *(weights << self._table_bits)]


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of ids in the range 0 to ``MAX_ID``."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"A block holds one or more ids from 0 to {MAX_ID}")
    ids = np.ascontiguousarray(ids, TOKEN_ID_DTYPE)
    is_used = np.bincount(ids) > 0
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)
    by_step = (
        np.pad(symbols, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    digits, lengths = _encode_lanes(
        by_step, _ContextMixingModel(int(is_used.sum()), n_lanes)
    )
    alphabet = zlib.compress(np.packbits(is_used))
    header = _HEADER.pack(_MAGIC, len(ids), zlib.crc32(ids), len(alphabet))
    content = b"".join([header, alphabet, lengths.astype("<u2"), digits.astype("<u4")])
    return content + zlib.crc32(content).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into its ids.

    Raises:
        CorruptBlockError: If a checksum does not match.
    """
    if block[:4] != _MAGIC or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("The block's bytes do not match its checksum")
    _, n_ids, checksum, alphabet_bytes = _HEADER.unpack_from(block)
    n_lanes, n_steps = _lane_shape(n_ids)
    pos = _HEADER.size + alphabet_bytes
    is_used = np.unpackbits(
        np.frombuffer(zlib.decompress(block[_HEADER.size : pos]), np.uint8)
    )
    alphabet = np.flatnonzero(is_used).astype(TOKEN_ID_DTYPE)
    offsets = lengths_to_offsets(np.frombuffer(block, "<u2", n_lanes, pos))
    digits = np.frombuffer(block, "<u4", offsets[-1], pos + 2 * n_lanes).astype(
        np.uint64
    )
    by_step = _decode_lanes(
        digits, offsets[:-1], n_steps, _ContextMixingModel(len(alphabet), n_lanes)
    )
    ids = alphabet.take(by_step.T.ravel()[:n_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _STEPS)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(
    by_step: np.ndarray, model: _ContextMixingModel
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each lane with a 64-bit range, emitting the top 32 bits on each renormalization."""
    n_steps, n_lanes = by_step.shape
    digits = np.zeros((n_steps + 2, n_lanes), np.uint64)
    flat_digits = digits.ravel()
    cursor = np.arange(n_lanes)
    low, low_at_shift = np.zeros((2, n_lanes), np.uint64)
    span = ~low

    def renormalize(lanes: np.ndarray) -> None:
        value, pos = low[lanes], cursor[lanes]
        # The lower bound overflows at most once between renormalizations, which signals a carry.
        flat_digits[pos[value < low_at_shift[lanes]] - n_lanes] += 1
        flat_digits[pos] = value >> 32
        low[lanes] = low_at_shift[lanes] = value << 32
        span[lanes] <<= 32
        cursor[lanes] = pos + n_lanes

    for symbols in by_step:
        start, width = model.interval(symbols)
        span >>= model.total_bits
        low += span * start
        span *= width
        renormalize(np.flatnonzero(span < 2**32))
        model.learn(symbols)
    for _ in range(2):
        renormalize(np.arange(n_lanes))

    lengths = cursor // n_lanes
    output = digits[: lengths.max()].T[np.arange(lengths.max()) < lengths[:, None]]
    while len(overflowing := np.flatnonzero(output >> 32)):
        output[overflowing] -= 2**32
        output[overflowing - 1] += 1
    return output, lengths


def _decode_lanes(
    digits: np.ndarray,
    lane_starts: np.ndarray,
    n_steps: int,
    model: _ContextMixingModel,
) -> np.ndarray:
    code_offset = digits[lane_starts] << 32 | digits[lane_starts + 1]
    cursor = lane_starts + 2
    span = ~np.zeros(len(lane_starts), np.uint64)
    by_step = np.empty((n_steps, len(lane_starts)), np.int32)
    for symbols in by_step:
        span >>= model.total_bits
        symbols[:] = model.symbol_at((code_offset // span).astype(np.int32))
        start, width = model.interval(symbols)
        code_offset -= span * start
        span *= width
        refill_lanes = np.flatnonzero(span < 2**32)
        code_offset[refill_lanes] = (
            code_offset[refill_lanes] << 32 | digits[cursor[refill_lanes]]
        )
        span[refill_lanes] <<= 32
        cursor[refill_lanes] += 1
        model.learn(symbols)
    return by_step
