"""Lossless round-trip tests for token files. Invalid blocks are corrupted deliberately."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from wardstar.llm import token_files
from wardstar.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from wardstar.llm.token_files import read_token_files, write_token_files
from wardstar.llm.word_cache import tokenizer_file_path

RNG = np.random.default_rng(3)
BLOCKS = {
    "one id": np.array([MAX_ID]),
    "constant": np.full(70_001, 5),
    "uniform": RNG.integers(0, MAX_ID, 200_003),
    "skewed": RNG.zipf(1.3, 300_000) % 50_257,
}


@pytest.fixture(scope="module")
def byte_level():
    return Tokenizer.from_file(tokenizer_file_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def by_word(byte_level):
    return token_files._load_encoder(byte_level.to_str())


@pytest.mark.parametrize("name", BLOCKS)
def test_block_round_trip(name):
    assert np.array_equal(decode_block(encode_block(BLOCKS[name])), BLOCKS[name])


@pytest.mark.parametrize("order", [1, 2])
def test_model_learns_each_context_order(order):
    # All IDs are equally frequent, and each is determined by the preceding `order` IDs.
    cycle = (
        np.arange(64)
        if order == 1
        else np.outer(np.arange(1, 17), np.arange(17)).ravel() % 17
    )
    ids = np.resize(cycle, 100_000)
    assert 8 * len(encode_block(ids)) / len(ids) < 0.5


def test_model_learns_from_every_step():
    # Sixteen IDs (4 bits of entropy each) occur only late in a lane, never at steps divisible by 8.
    steps = np.arange(512)
    ids = np.random.default_rng(4).integers(1, 17, (200, 512)) * (
        (steps >= 64) & (steps % 8 > 0)
    )
    assert 8 * len(encode_block(ids.ravel())) / ids.size < 6


def test_corrupt_block_raises():
    block = encode_block(np.arange(100) % 7)
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (b"", block[:-1], *flipped_blocks):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@settings(max_examples=500, deadline=None, database=None)
@given(
    some.lists(some.sampled_from([*"aZé×ß1 \n\t.,'s\xa0\x85\u2003日", "<|endoftext|>"]))
)
def test_per_word_encoding_matches_full_text_encoding(byte_level, by_word, parts):
    text = "".join(parts)
    ids, _ = by_word.encode(pa.array([text]))
    assert ids.tolist() == byte_level.encode(text, add_special_tokens=False).ids


def test_word_splitting_preserves_ids_for_all_four_symbol_sequences(
    byte_level, by_word
):
    symbols = [*"sé×÷я1 \n\r!/'\xa0", "<|endoftext|>"]
    texts = ["".join(parts) for parts in product(symbols, repeat=4)]
    ids, offsets = by_word.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in byte_level.encode_batch(texts, add_special_tokens=False)
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_contain_all_ids_in_document_order(
    as_if_large, tmp_path, draw, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(draw, 20_000),
        *(random_text(draw, 30) for _ in range(40)),
    ]
    rows = [(None, "no id"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    docs = documents(as_if_large, draw.sample(rows, len(rows)), block="own")
    write_token_files(
        docs, str(tmp_path / "ids"), tokenizer_file_path(name), end_id=7, block_ids=300
    )
    actual = read_token_files(as_if_large, str(tmp_path / "ids")).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file_path(name))
    start = 0
    for row, (doc_id, text) in zip(
        sorted(actual, key=lambda row: row.start), rows, strict=True
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        assert (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) == (
            doc_id,
            start,
            len(ids),
            ids,
        )
        start += len(ids)


def test_empty_input_writes_empty_stream_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "ids"),
        tokenizer_file_path("byte_bpe_50k.json"),
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)
