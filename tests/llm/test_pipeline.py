"""End-to-end pipeline tests on a corpus with injected cases. The only "toxic" word is made up."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import replace_random_words, random_text
from tests.support import collect_sorted_rows
from wardstar.llm.queries import PIECE_MODEL, read_table
from wardstar.llm.sentence_pieces import decode_pieces
from wardstar.llm.word_cache import tokenizer_file_path

RNG = random.Random(4)
CLEAN = {n: random_text(RNG, 150) for n in range(150)}
TOXIC = {
    n: " zork ".join(random_text(RNG, 20) for _ in range(5)) for n in range(200, 230)
}
DUPLICATES = {300: CLEAN[1], 301: replace_random_words(RNG, CLEAN[2], 2)}
UNIQUE_TEXT = " ".join(f"own{n}" for n in range(100))
WITH_REPEATED_PASSAGES = {
    400: f"{UNIQUE_TEXT} {CLEAN[3]}",
    401: f"{CLEAN[4]} {CLEAN[5]}",
}
EMPTY_TEXTS = {500: None, 501: ""}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | TOXIC | DUPLICATES | WITH_REPEATED_PASSAGES | EMPTY_TEXTS
    rows = [
        {"doc_id": n, "text": text, "source": ["a", "b", None][n % 3], "row": "own"}
        | {"n_chars": text and len(text) or 0, "removed_words": "own"}
        for n, text in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[0]]), output_dir / "documents.parquet"
    )
    labels = {"doc_id": list(texts), "toxic": [int(n in TOXIC) for n in texts]}
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def tables(spark, corpus_dir):
    """Run the pipeline once and return each stage's input, followed by the final output."""
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run(spark, corpus_dir)
    return [*stage_inputs, result_df]


def test_each_filter_removes_only_its_injected_cases(tables):
    non_toxic, deduplicated, trimmed = (
        collect_sorted_rows(docs, "doc_id", "text") for docs in tables[1:4]
    )
    assert dict(non_toxic) == CLEAN | DUPLICATES | WITH_REPEATED_PASSAGES | EMPTY_TEXTS
    assert deduplicated == list((CLEAN | WITH_REPEATED_PASSAGES | EMPTY_TEXTS).items())
    assert trimmed == list((CLEAN | {400: UNIQUE_TEXT} | EMPTY_TEXTS).items())


def test_stages_preserve_schema_and_keep_n_chars_accurate(tables):
    for docs in tables[1:-1]:
        assert docs.dtypes == tables[0].dtypes
        assert docs.filter(
            "n_chars != length(text) OR removed_words != 'own'"
        ).isEmpty()


def test_token_ids_decode_to_mix_with_expected_source_proportions(tables):
    decoded = collect_sorted_rows(
        decode_pieces(tables[-1], tokenizer_file_path(PIECE_MODEL)), "source", "text"
    )
    assert decoded == collect_sorted_rows(tables[-2], "source", "text")
    word_counts = Counter(source for source, text in decoded for _ in text.split())
    assert word_counts == pytest.approx({"a": 15_000, "b": 6_300, None: 12_600}, abs=16)


def test_every_stage_handles_empty_input(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").filter("doc_id < 0")
    assert all(
        stage(spark, docs, corpus_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
