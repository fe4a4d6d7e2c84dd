"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A large document is split into chunks at arbitrary character offsets. Each chunk yields a max-plus
transfer matrix between the pieces that may span its two boundaries. Multiplying these small
matrices determines which piece spans each boundary, and each chunk then traces its own part of the
best path. The ids match those of a single pass over the whole text. A document that fits in one
chunk is never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardstar.llm.arrays import to_list_array
from wardstar.llm.frames import with_node_id, restore_input_columns, stored
from wardstar.llm.lattice import Lattice, find_boundary_states
from wardstar.llm.tasks import Columns, make_arrow_udf, map_partitions
from wardstar.llm.word_cache import WordCache, pack_ids

# The character SentencePiece uses to represent a space within pieces.
_SPACE_MARKER = "▁"

_TEXT_BATCH_BYTES = 2**22

_ENCODED_TYPE = "struct<ids: array<int>, lossless: boolean>"
_TRANSFER_MATRIX_TYPE = (
    "array<struct<entry: array<int>, exit: array<int>, score: double>>"
)


class _Vocabulary:
    """A model's vocabulary. The SentencePiece library only loads it and normalizes text."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                self._ids[piece] = (piece_id,)
        if len(self._byte_ids) != 256:
            raise ValueError(
                "The model must fall back on bytes for characters that it lacks"
            )
        self._surfaces = pa.array(surfaces)
        self._prefix = b" " * processor.normalize("a").startswith(_SPACE_MARKER)

        scores = {
            piece: processor.get_score(piece_id)
            for piece, (piece_id,) in self._ids.items()
        }
        # A BPE model's scores are merge ranks, so they are all integers.
        self.lattice = Lattice(
            scores, byte_pair=all(map(float.is_integer, scores.values()))
        )
        self._is_gap = np.ones((256, 256), bool)
        self._is_gap[:, 0x80:0xC0] = False
        self._is_gap[
            *zip(*{pair for piece in scores for pair in pairwise(piece.encode())})
        ] = False
        self._words = WordCache(self._may_cut, self._encode_words)

    def normalize(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalization, which also replaces spaces with the space marker."""
        return [
            self._processor.normalize(text) if text else ""
            for text in texts.to_pylist()
        ]

    def trace(self, normalized: pa.Array) -> pa.Array:
        """Return the ids of the best segmentation of each normalized text."""
        ids, offsets = self._words.encode(normalized)
        return to_list_array(ids.astype(np.int32), offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, or to null if any id is null or out of vocabulary."""
        ids = ids.fill_null([])
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        pieces = self._surfaces.take(pc.if_else(is_known, flat_ids, None))
        joined = pc.binary_join(
            to_list_array(pieces, pc.subtract(ids.offsets, ids.offsets[0])), b""
        )
        texts = [
            (
                None
                if data is None
                else data.removeprefix(self._prefix).decode(errors="replace")
            )
            for data in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def checked(self, texts: pa.Array, ids: pa.Array) -> pa.Array:
        """Return structs of the ids and a flag for whether they decode to the original text."""
        lossless = pc.equal(self.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode whole texts and check whether each round trip is lossless."""
        return self.checked(
            texts, self.trace(pa.array(self.normalize(texts), pa.string()))
        )

    def matrices(self, *chunk_cols: pa.Array) -> list[list[tuple]]:
        """Return the entries of each chunk's transfer matrix."""
        transfers = map(
            self.lattice.transfer, *(column.to_pylist() for column in chunk_cols)
        )
        return [
            [(*states, score) for states, score in matrix.items()]
            for matrix in transfers
        ]

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._is_gap.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pack_ids(map(self._word_ids, words.to_numpy(zero_copy_only=False)))

    def _word_ids(self, word: str) -> list[int]:
        ids = []
        for piece in self.lattice.segment(word):
            ids += self._ids.get(piece) or map(self._byte_ids.get, piece.encode())
        return ids


# Weak keys evict the loaded model when a worker moves on to other work and drops the broadcast.
_vocabulary_cache: WeakKeyDictionary[Broadcast, _Vocabulary] = WeakKeyDictionary()


class _BroadcastModel:
    """A model file that is broadcast to the executors and cached by each worker while in use."""

    def __init__(self, spark: SparkSession, path: str):
        self._file = spark.sparkContext.broadcast(Path(path).read_bytes())

    def vocabulary(self) -> _Vocabulary:
        """Return the cached vocabulary, loading it on first use."""
        if self._file not in _vocabulary_cache:
            _vocabulary_cache[self._file] = _Vocabulary(self._file.value)
        return _vocabulary_cache[self._file]

    def apply(
        self, method: Callable, return_type: str, *columns: Column | str
    ) -> Column:
        """Apply a vocabulary method to columns as an Arrow UDF."""

        def call_method(*arrays: pa.Array) -> pa.Array | list:
            return method(self.vocabulary(), *arrays)

        return make_arrow_udf(call_method, return_type, _TEXT_BATCH_BYTES)(*columns)


def encode_pieces(
    docs_df: DataFrame, model_path: str, chunk_chars: int = 2**16
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, their count ``n_tokens``, and a ``lossless`` flag.

    Null or empty text produces no ids. ``lossless`` is true if decoding reproduces the text. It is
    false if the model's normalization changes the text or the text contains the space marker U+2581.

    Args:
        model_path: Driver-local path to a unigram or BPE model with byte fallback.
        chunk_chars: Chunk length in characters. Affects how work is distributed, not the result.
    """
    model = _BroadcastModel(docs_df.sparkSession, model_path)
    placeholder_df = docs_df.withColumn("ids", F.lit(0))
    nested_df = placeholder_df.selectExpr("struct(* EXCEPT (text)) AS row", "text")
    is_large = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    single_pass = model.apply(_Vocabulary.encode, _ENCODED_TYPE, "text")
    small_df = nested_df.filter(~is_large).select("row", single_pass.alias("encoded"))
    large_df = with_node_id(nested_df.filter(is_large))
    checked = model.apply(
        _Vocabulary.checked, _ENCODED_TYPE, "text", F.coalesce("ids", F.array())
    )
    scanned_df = large_df.join(
        _scan(large_df, model, chunk_chars), "node", "left"
    ).select("row", checked)
    encoded_df = small_df.union(scanned_df).select("row", "encoded.*")
    result_df = encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))
    return restore_input_columns(result_df, "ids", "n_tokens", "lossless")


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column.

    Null lists and control ids decode to empty text, and invalid UTF-8 bytes decode to U+FFFD. The
    text is null if the list contains a null or an out-of-vocabulary id.
    """
    model = _BroadcastModel(encoded_df.sparkSession, model_path)
    return encoded_df.withColumn(
        "text", model.apply(_Vocabulary.decode, "string", "ids")
    )


def _scan(large_df: DataFrame, model: _BroadcastModel, chunk_chars: int) -> DataFrame:
    """Return ``ids`` per ``node``. Only its matrices and final ids are aggregated in one task."""
    schema = "node bigint, place int, before string, chunk string, after string"
    split_df = map_partitions(
        large_df.drop("row"), partial(_split_into_chunks, model, chunk_chars), schema
    )
    matrix = model.apply(
        _Vocabulary.matrices, _TRANSFER_MATRIX_TYPE, "before", "chunk", "after"
    )
    chunks_df = stored(
        split_df.repartition("node", "place").withColumn("matrix", matrix)
    )

    def collect_ordered(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("place", column)))[column]

    overlaps_udf = make_arrow_udf(
        _compute_boundary_overlaps, "array<struct<skip: int, more: int>>"
    )
    boundaries_df = stored(
        chunks_df.groupBy("node")
        .agg(collect_ordered("matrix").alias("matrices"))
        .withColumn("overhangs", overlaps_udf("matrices"))
        .select("node", F.posexplode("overhangs").alias("place", "overhang"))
    )
    skip = F.col("overhang.skip")
    extra = F.col("overhang.more")
    aligned_text = F.substring(
        F.concat("chunk", "after"), skip + 1, F.length("chunk") + extra - skip
    )
    ids = model.apply(_Vocabulary.trace, "array<int>", aligned_text)
    chunk_ids_df = chunks_df.join(boundaries_df, ["node", "place"]).withColumn(
        "ids", ids
    )
    return chunk_ids_df.groupBy("node").agg(
        F.flatten(collect_ordered("ids")).alias("ids")
    )


def _split_into_chunks(
    model: _BroadcastModel, size: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slices:
        vocabulary = model.vocabulary()
        margin = vocabulary.lattice.longest
        for node, text in zip(
            batch["node"].to_pylist(), vocabulary.normalize(batch["text"])
        ):
            starts = range(0, len(text), size)
            yield (
                [node] * len(starts),
                list(range(len(starts))),
                [text[max(start - margin, 0) : start] for start in starts],
                [text[start : start + size] for start in starts],
                [text[start + size : start + size + margin] for start in starts],
            )


def _compute_boundary_overlaps(documents: pa.Array) -> list[list[tuple[int, int]]]:
    """Return how far the best path's pieces extend past each chunk's two boundaries."""
    overlaps = []
    for document in documents.to_pylist():
        matrices = [
            {
                (tuple(cell["entry"]), tuple(cell["exit"])): cell["score"]
                for cell in matrix
            }
            for matrix in document
        ]
        overlaps.append(
            list(pairwise(end for _, end in find_boundary_states(matrices)))
        )
    return overlaps
