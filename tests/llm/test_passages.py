"""Tests for repeated passage removal and match chaining against brute-force references."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, split, words
from tests.support import sort_rows
from wardstar.llm import passages
from wardstar.llm.chaining import (
    Alignment,
    ExactMatch,
    align_chain,
    score_chains,
    merge_seeds,
)
from wardstar.llm.passages import cut_repeated_passages


def test_fenwick_tree_chain_scores_match_brute_force(draw):
    matches = sorted(
        ExactMatch(*draw.choices(range(400), k=2), draw.randint(8, 40))
        for _ in range(150)
    )
    best_scores = []
    for match in matches:
        candidate_scores = [
            score - (match.at - prev.end + match.source_at - prev.source_end) / 4
            for prev, score in zip(matches, best_scores)
            if prev.end <= match.at and prev.source_end <= match.source_at
        ]
        best_scores.append(match.length + max([0, *candidate_scores]))
    assert [score for score, _ in score_chains(matches)] == pytest.approx(best_scores)


def test_alignment_counts_edits_and_stops_where_texts_diverge():
    source = list(range(100))
    text = [
        -1,
        -2,
        *source[10:30],
        -3,
        *source[31:50],
        *source[52:70],
        -4,
        *source[70:80],
        -5,
    ]
    chain = merge_seeds([(5, 13), (9, 17), (45, 55)], seed_words=8)
    assert chain == [ExactMatch(5, 13, 12), ExactMatch(45, 55, 8)]
    assert list(align_chain(chain, text, source, 0.8, reach=58)) == [
        Alignment(2, 71, edits=4)
    ]


def test_removes_only_repeated_spans_of_at_least_fifty_words(
    as_if_large, monkeypatch, draw
):
    monkeypatch.setattr(passages, "MATCHES_PER_PART", 40)
    shared_passages = [
        [f"p{passage_id}w{n}" for n in range(size)]
        for passage_id, size in enumerate([49, 50, 51, 400])
    ]
    texts = []
    for doc_id in range(120):
        passage = draw.choice(shared_passages)
        excerpt = (
            passage
            if len(passage) < 60
            else passage[draw.randrange(170) : -draw.randrange(1, 170)]
        )
        unique_words = [f"d{doc_id}w{n}" for n in range(draw.choice([0, 1, 30, 90]))]
        texts.append(
            " ".join(
                unique_words[: len(unique_words) // 2]
                + excerpt
                + unique_words[len(unique_words) // 2 :]
            )
        )
    texts += ["la " * 3_000, "la " * 2_000 + "end", *[random_text(draw, 30_000)] * 2]
    docs = documents(as_if_large, enumerate(texts)).repartition(7)
    seen = set()
    for row, text in zip(
        sorted(cut_repeated_passages(docs).collect()), texts, strict=True
    ):
        tokens = text.split()
        ngram_hashes = [
            hash(tuple(tokens[i : i + 50])) for i in range(len(tokens) - 49)
        ]
        repeated_positions = {
            i + offset
            for i, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen
            for offset in range(50)
        }
        seen.update(ngram_hashes)
        removed_positions = {
            start + offset
            for _, start, count, _ in row.passages
            for offset in range(count)
        }
        assert removed_positions == repeated_positions
        remaining_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        assert (row.text, row.removed_words) == (
            remaining_text if removed_positions else text,
            len(removed_positions),
        )


def test_removes_repeat_when_earlier_documents_contain_fragments_of_it(spark):
    passage = [f"w{n}" for n in range(70)]
    texts = [" ".join(part) for part in (passage[:40], passage[30:], *[passage] * 4)]
    texts += ["la " * 45, "la " * 300, "la " * 120]
    result_rows = sorted(
        cut_repeated_passages(documents(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in result_rows] == [
        *texts[:3],
        "",
        "",
        "",
        *texts[6:8],
        "",
    ]
    assert [row.passages for row in result_rows[3:6]] == [[(2, 0, 70, 0)]] * 3


@pytest.mark.parametrize("cells", [1, 2**10], ids=["full bitmap", "sparse bitmap"])
def test_finds_all_repeated_spans_in_overlapping_excerpts(
    as_if_large, monkeypatch, draw, cells
):
    monkeypatch.setattr(passages, "_BITMAP_CELLS", cells)
    spans = [(start, 45) for start in range(0, 600, 20)]
    spans += [(draw.randrange(500), draw.randint(48, 130)) for _ in range(60)]
    texts = [
        " ".join(f"w{start + offset}" for offset in range(size))
        for start, size in spans
    ]
    docs = documents(as_if_large, enumerate(texts)).repartition(3)
    seen = set()
    for row, (start, size) in zip(
        sorted(cut_repeated_passages(docs).collect()), spans, strict=True
    ):
        ngram_starts = range(start, start + size - 49)
        repeated_positions = {
            ngram_start - start + offset
            for ngram_start in ngram_starts
            if ngram_start in seen
            for offset in range(50)
        }
        seen.update(ngram_starts)
        assert row.text.split() == [
            f"w{start + i}" for i in range(size) if i not in repeated_positions
        ]
        for source_id, position, count, _ in row.passages:
            assert source_id < row.doc_id
            assert (
                " ".join(texts[row.doc_id].split()[position : position + count])
                in texts[source_id]
            )


def test_removes_fuzzy_matches_and_preserves_edge_case_rows(spark, draw):
    passage = words(draw, 120)
    fuzzy_copy = [
        *passage[:20],
        "changed",
        *passage[21:45],
        *passage[47:70],
        "a",
        "b",
        *passage[70:],
    ]
    original_text = " ".join(passage)
    self_repeated_text = random_text(draw, 60)
    unchanged_rows = [
        (1, original_text),
        (1, original_text),
        (2, f"{self_repeated_text} {self_repeated_text}"),
        *((9, t) for t in EDGE_CASE_TEXTS * 2),
    ]
    trimmed_cases = [
        (3, f"Début!\n{' '.join(fuzzy_copy)}\n\nFin!", "Début!\nFin!"),
        (4, f"Only-this \t{original_text.upper().replace('É', 'é')} ", "Only-this"),
        (None, original_text, ""),
    ]
    docs = documents(
        spark, [*trimmed_cases, *unchanged_rows], key="own", evidence="own"
    )
    result_rows = cut_repeated_passages(docs).collect()
    expected = [
        *unchanged_rows,
        *((doc_id, remaining_text) for doc_id, _, remaining_text in trimmed_cases),
    ]
    assert sort_rows(row[:4] for row in result_rows) == sort_rows(
        (*row, "own", "own") for row in expected
    )
    (fuzzy_row,) = (row for row in result_rows if row.doc_id == 3)
    assert (fuzzy_row.passages, fuzzy_row.removed_words) == (
        [(1, 1, 120, 5)],
        len(split(original_text)),
    )


def test_removes_all_text_from_exact_duplicate(spark, draw):
    text = random_text(draw, 80)
    result_rows = sorted(
        cut_repeated_passages(documents(spark, enumerate([text] * 2))).collect()
    )
    assert [row.text for row in result_rows] == [text, ""]


def test_empty_input(spark):
    assert cut_repeated_passages(documents(spark, [])).collect() == []
