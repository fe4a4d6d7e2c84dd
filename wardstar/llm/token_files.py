"""Write a corpus as a single range-coded stream of token ids, and read it back.

The stream is split into blocks of whole documents. Each block is compressed by ``range_coder`` and
stored as one Parquet row, along with its stream offset and its documents' ids and lengths. This
lets Spark handle file commits and task retries, and lets readers find a document without decoding.
"""

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from wardstar.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from wardstar.llm.frames import join_lookup
from wardstar.llm.range_coder import decode_block, encode_block
from wardstar.llm.tasks import Columns, map_partitions
from wardstar.llm.word_cache import TOKEN_ID_DTYPE, WordCache, pack_ids

# A shard is the output of one task. ``offset`` is the number of tokens in its preceding blocks.
BLOCK_SCHEMA = "shard int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"

_BLOCKS_PER_FILE = 32
_TEXT_BATCH_BYTES = 12 * 2**20

# The byte-level regex never splits a run of Latin letters, so such words can skip pre-tokenization.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_FENCE, _WORDS_PER_CALL = 0xFF, 16

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_ids: int = 2**22,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null text is treated as empty. Null ``doc_id`` values sort first, and ties are broken by text.

    Args:
        path: Output directory, which must not already exist.
        tokenizer_path: Path on the driver to a tokenizer file in the ``tokenizers`` format.
        block_ids: Target tokens per block. A block ends with the document that reaches this size.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    encode = partial(_encode_blocks, definition, end_id, block_ids)
    blocks = map_partitions(sorted_docs, encode, BLOCK_SCHEMA, _TEXT_BATCH_BYTES)
    blocks.write.options(
        compression="none", maxRecordsPerFile=_BLOCKS_PER_FILE
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, stream offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of packed little-endian uint32 values. A corrupt block fails the job.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    block_size = F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    shard_sizes = blocks.groupBy("shard").agg(F.sum(block_size).alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    blocks_with_offsets = join_lookup(
        blocks, shard_sizes.withColumn("earlier", shard_offset), ["shard"], "offset"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(blocks_with_offsets, _decode_documents, schema)


def _encode_blocks(
    definition: Broadcast, end_id: int, block_ids: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard, offset = TaskContext.get().partitionId(), 0
    for documents in _group_into_blocks(
        _tokenize_documents(definition, end_id, slices), block_ids
    ):
        doc_ids, token_ids = zip(*documents, strict=True)
        lengths = list(map(len, token_ids))
        yield [shard], [offset], [doc_ids], [lengths], [
            encode_block(np.concatenate(token_ids))
        ]
        offset += sum(lengths)


def _tokenize_documents(
    definition: Broadcast, end_id: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in slices:
        token_ids, offsets = _load_encoder(definition.value).encode(batch["text"])
        doc_ends = offsets[1:-1] + np.arange(1, len(batch))
        documents = np.split(np.insert(token_ids, offsets[1:], end_id), doc_ends)
        yield from zip(batch["doc_id"].to_pylist(), documents, strict=True)


def _group_into_blocks(
    documents: Iterator[tuple], block_ids: int
) -> Iterator[list[tuple]]:
    block, n_tokens = [], 0
    for doc_id, token_ids in documents:
        block.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= block_ids:
            yield block
            block, n_tokens = [], 0
    if block:
        yield block


def _decode_documents(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row in (row for batch in slices for row in batch.to_pylist()):
        offsets = lengths_to_offsets(row["lengths"])
        starts = row["earlier"] + row["offset"] + offsets[:-1]
        token_ids = to_binary_array(decode_block(row["block"]), offsets)
        yield row["doc_ids"], starts, row["lengths"], token_ids


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> WordCache:
    """Load a tokenizer. GPT-2-style byte-level tokenizers encode per word, others per text."""
    # Disable tokenizer threading, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        encode = partial(tokenizer.encode, add_special_tokens=False)
        return pack_ids(encode(text).ids for text in texts.to_pylist())

    if not _uses_gpt2_pre_tokenizer(tokenizer):
        return WordCache(_no_boundary_mask, encode_texts)
    bpe_tokenizer = Tokenizer(tokenizer.model)

    def encode_words(words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        parts = encode_texts(words.filter(~is_plain)), _apply_bpe_merges(
            bpe_tokenizer, words.filter(is_plain)
        )
        positions = np.where(
            is_plain, len(parts[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
        )
        return pa.concat_arrays(parts).take(positions - 1)

    return WordCache(_word_boundary_mask, encode_words)


def _apply_bpe_merges(bpe_tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """BPE-encode many words in one call, delimited by a byte that never occurs in UTF-8."""
    data, offsets = flatten_bytes(words)
    chars, _ = codecs.charmap_decode(
        np.insert(data, offsets[1:], _FENCE).tobytes(), None, _BYTE_LEVEL_ALPHABET
    )
    chunk_bounds = [*(offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL], len(chars)]
    encodings = bpe_tokenizer.encode_batch_fast(
        [chars[start:end] for start, end in pairwise(chunk_bounds)]
    )
    token_ids = flatten_bytes(pack_ids(encoding.ids for encoding in encodings))[0].view(
        TOKEN_ID_DTYPE
    )
    is_delimiter = token_ids == bpe_tokenizer.token_to_id(_BYTE_LEVEL_ALPHABET[_FENCE])
    word_ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
    return to_binary_array(token_ids[~is_delimiter], np.append(0, word_ends))


def _uses_gpt2_pre_tokenizer(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
        and not any(token.rstrip or token.single_word for token in added_tokens)
        and all(re.fullmatch(r"</?[^\s!-/]*>", token.content) for token in added_tokens)
        and sum(
            _BYTE_LEVEL_ALPHABET[_FENCE] in token for token in tokenizer.get_vocab()
        )
        == 1
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark positions where the byte-level regex is guaranteed to split.

    These are before whitespace, between a letter and punctuation from ``!`` to ``/``, and between
    a single newline and a word. Nearly all of the resulting words match ``_PLAIN_WORD``.
    """
    current_byte = data[:-1]
    next_byte = data[1:]
    prev_byte = np.roll(data, 1)[:-1]
    is_ascii_letter = (data | 32) - ord("a") < 26
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_letter = is_ascii_letter[:-1] | (
        (prev_byte == 0xC3) & (current_byte | 32 != 0xB7)
    )
    # No two-byte character from U+00C0 onwards is whitespace.
    is_visible = (current_byte - ord("!") < 94) | (prev_byte - 0xC3 < 29)
    before_space = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    before_punctuation = next_byte - ord("!") <= ord("/") - ord("!")
    is_single_newline = (current_byte == ord("\n")) & (prev_byte - ord("!") < 94)
    before_line_start = is_single_newline & (
        is_ascii_letter[1:] | (next_byte - 0xC3 < 29)
    )
    return (
        (is_visible & before_space)
        | (is_letter & before_punctuation)
        | before_line_start
    )


def _no_boundary_mask(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data[1:]), bool)
