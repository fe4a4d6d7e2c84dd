"""Tests for chunked tokenization: SentencePiece parity, optimal segmentation and round trips."""

from functools import cache
from itertools import pairwise

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import collect_sorted_rows
from wardstar.llm.lattice import Lattice, find_boundary_states, product
from wardstar.llm.sentence_pieces import decode_pieces, encode_pieces
from wardstar.llm.word_cache import tokenizer_file_path

MODEL = tokenizer_file_path("piece_bpe_32k.model")
SCORES = {
    "a": -2,
    "b": -2.5,
    "c": -3,
    "ab": -3,
    "ba": -3.25,
    "aa": -3.5,
    "aba": -4.5,
    "bbab": -5,
}


def build_transfer_matrices(lattice, text, chunk_size):
    context_size = lattice.longest
    return [
        lattice.transfer(
            text[:start][-context_size:],
            text[start : start + chunk_size],
            text[start + chunk_size :][:context_size],
        )
        for start in range(0, len(text), chunk_size)
    ]


@cache
def best_score(text):
    prefix_pieces = [piece for piece in SCORES if text.startswith(piece)]
    return max(
        (SCORES[p] + best_score(text[len(p) :]) for p in prefix_pieces), default=0
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16])
def test_chunked_unigram_segmentation_is_optimal(draw, size):
    lattice = Lattice(SCORES, byte_pair=False)
    for _ in range(60):
        text = "".join(draw.choices("aaabbbc", k=draw.randint(1, 60)))
        states = find_boundary_states(build_transfer_matrices(lattice, text, size))
        boundaries = [
            min(chunk_index * size, len(text)) + end
            for chunk_index, (_, end) in enumerate(states)
        ]
        pieces = [
            piece
            for span in pairwise(boundaries)
            for piece in lattice.segment(text[slice(*span)])
        ]
        assert "".join(pieces) == text
        assert sum(map(SCORES.get, pieces)) == best_score(text)


def test_transfer_matrix_product_is_associative():
    first, second, third = build_transfer_matrices(
        Lattice(SCORES, byte_pair=False), "abbababaabbabab", 5
    )
    assert product(product(first, second), third) == product(
        first, product(second, third)
    )


@pytest.mark.parametrize("chunk_chars", [3, 37, 2**16])
def test_token_ids_match_sentencepiece_at_any_chunk_size(spark, draw, chunk_chars):
    long_text = random_text(draw, max(100, chunk_chars // 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "")[:2_000],
        "a▁b",
    ]
    docs = documents(spark, [(None, text) for text in texts], node="own")
    docs = docs.withColumn("original", docs.text)
    result_rows = decode_pieces(
        encode_pieces(docs, MODEL, chunk_chars), MODEL
    ).collect()
    reference_tokenizer = SentencePieceProcessor(model_file=MODEL)
    assert [row.node for row in result_rows] == ["own"] * len(texts)
    for row in result_rows:
        assert row.ids == reference_tokenizer.encode(row.original or "")
        assert (row.n_tokens, row.text) == (
            len(row.ids),
            reference_tokenizer.decode(row.ids),
        )
        assert (
            row.lossless
            == (row.text == (row.original or ""))
            == (row.original != "a▁b")
        )


def test_decode_handles_null_special_and_invalid_ids(spark):
    rows = [(1, None, ""), (2, [1, 2], ""), (3, [258], "\ufffd")]
    rows += [(4, [-1], None), (5, [None], None)]
    encoded_df = spark.createDataFrame(
        [row[:2] for row in rows], "id int, ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, MODEL), "id", "text") == [
        row[::2] for row in rows
    ]


def test_empty_input(spark):
    assert encode_pieces(documents(spark, []).select("text"), MODEL).collect() == []
