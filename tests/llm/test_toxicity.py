"""Tests for the toxicity classifier, including held-out accuracy.

The toxic phrases in the small corpus are made-up nonsense.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words
from tests.support import data_dir, collect_sorted_rows
from wardstar.llm import queries, toxicity
from wardstar.llm.toxicity import (
    drop_toxic,
    join_labels,
    score_toxicity,
    train_toxicity,
)
from wardstar.operators import joins

TOXIC_PHRASES = [
    "zork",
    "green goose",
    "blurgs",
    "blurged",
    "blurging",
    "blurgful",
    "blurgish",
]
BENIGN_PHRASES = ["green", "goose"]


def random_text_with_phrases(rng, phrases):
    tokens = words(rng, 80)
    for phrase in phrases:
        tokens.insert(rng.randrange(len(tokens)), phrase)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(2)
    toxic = [
        (
            random_text_with_phrases(
                rng, [*TOXIC_PHRASES[:2], rng.choice(TOXIC_PHRASES[2:])]
            ),
            1,
        )
        for _ in range(60)
    ]
    benign = [(random_text_with_phrases(rng, BENIGN_PHRASES), 0) for _ in range(400)]
    edge_cases = [(text, label) for text in EDGE_CASE_TEXTS for label in (0, 1, None)]
    return toxic + benign + edge_cases


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_toxicity(spark.createDataFrame(examples, "text string, toxic int"))


def test_prediction_uses_words_stems_and_bigrams(spark, model, draw):
    cases = [
        (["ZORK!"] * 3, 1),
        (["«blurgward»"] * 6, 1),
        (["green goose"] * 4, 1),
        (["goose green"] * 3, 0),
        (["neverseen"] * 3, 0),
    ]
    texts = [random_text_with_phrases(draw, phrases) for phrases, _ in cases]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (n, case[1]) for n, case in enumerate(cases)
    ]


def test_vocabulary_and_unseen_probabilities_sum_to_one_per_class(examples, model):
    language_model = model.language
    vocab_keys = np.unique(
        toxicity._compute_word_keys(pa.array([text for text, _ in examples]))[1]
    )
    probs = language_model.probabilities(
        np.zeros(len(vocab_keys), np.int32), vocab_keys
    )
    unseen_mass = language_model.unseen * toxicity._UNSEEN_WORDS
    assert (probs > 0).all()
    assert probs.sum(axis=0) + unseen_mass == pytest.approx(1, abs=0.04)
    bigram, keys = toxicity._compute_word_keys(pa.array(["green goose"]))
    _, (benign_prob, toxic_prob) = language_model.probabilities(
        toxicity._context_keys(keys, bigram), keys
    )
    assert benign_prob < 0.05 < 0.9 < toxic_prob < 1


@pytest.mark.parametrize(
    "most_rows", [-1, 1_000], ids=["all joined", "rare words joined"]
)
def test_distributed_model_scores_match_broadcast_model(
    model, as_if_large, monkeypatch, examples, most_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most_rows)
    monkeypatch.setattr(toxicity, "_HEAD_WORDS", 500)
    large_model = train_toxicity(
        as_if_large.createDataFrame(examples, "text string, toxic int")
    )
    assert isinstance(large_model.language, toxicity.DistributedKneserNey)
    assert (large_model.language._head.value is None) == (most_rows < 0)
    assert isinstance(model.language, toxicity.KneserNey)
    texts = [
        *(text for text, _ in examples),
        "blurgward neverseen",
        "green goose " * 50,
    ]
    docs = documents(as_if_large, enumerate(texts), node="own")
    joined_rows, broadcast_rows = (
        collect_sorted_rows(score_toxicity(docs, m)) for m in (large_model, model)
    )
    assert [row[:3] for row in joined_rows] == [row[:3] for row in broadcast_rows]
    assert np.allclose(
        [row[3:] for row in joined_rows], [row[3:] for row in broadcast_rows], rtol=1e-9
    )


def test_rare_words_are_looked_up_once_without_bigram_join(
    spark, monkeypatch, model, examples
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1_000)
    monkeypatch.setattr(toxicity, "_HEAD_WORDS", 5)
    monkeypatch.setattr(
        toxicity, "map_partitions", lambda *_: pytest.fail("Pairs were joined")
    )
    large_model = train_toxicity(
        spark.createDataFrame(examples, "text string, toxic int")
    )
    assert isinstance(large_model.language, toxicity.DistributedKneserNey)
    texts = [
        *(text for text, _ in examples[::10]),
        "neverseen neverseen",
        "green goose",
        "",
        None,
    ]
    docs = documents(spark, enumerate(texts * 2))
    joined_rows, broadcast_rows = (
        collect_sorted_rows(score_toxicity(docs, m).drop("text"))
        for m in (large_model, model)
    )
    assert np.allclose(joined_rows, broadcast_rows, rtol=1e-9)


def test_model_retains_all_words_and_discriminative_bigrams(spark):
    # Each phrase appears only in toxic texts, after eight distinct words.
    phrase_id_ranges = [
        range(start, start + 1_000) for start in range(0, 210_000, 1_000)
    ]
    toxic_texts = [
        " ".join(f"{prefix} {n}a {n}b" for n in ids)
        for ids in phrase_id_ranges
        for prefix in "stuvwxyz"
    ]
    benign_df = spark.range(400).selectExpr(
        "rpad('fine', 500000, ' ') AS text", "0 AS toxic"
    )
    toxic_df = documents(spark, enumerate(toxic_texts)).selectExpr("text", "1 AS toxic")
    language_model = train_toxicity(toxic_df.repartition(8).union(benign_df)).language
    bigrams, keys = toxicity._compute_word_keys(
        pa.array([f"{n}a {n}b" for n in range(210_000)])
    )
    probs = language_model.probabilities(toxicity._context_keys(keys, bigrams), keys)[
        1::2
    ]
    assert (probs[:, 1] > probs[:, 0]).all()
    assert np.isin(
        toxicity._bigram_key(keys[::2] % 2**24, keys[1::2]), language_model.pairs.index
    ).all()
    assert np.isin(keys, language_model.words.index).all()


def test_bigram_evidence_counts_distinct_contexts_not_duplicates(spark):
    class_counts = {
        "green goose": (1_400, 600),
        "grey heron": (8_000, 0),
        "blue finch": (4_400, 600),
    }
    examples = [
        (f"w{n} {phrase}", label)
        for phrase, counts in class_counts.items()
        for label, count in enumerate(counts)
        for n in range(count)
    ]
    examples += [("same red robin", 1)] * 600
    language_model = train_toxicity(
        spark.createDataFrame(examples, "text string, toxic int")
    ).language
    bigrams, keys = toxicity._compute_word_keys(pa.array([*class_counts, "red robin"]))
    bigram_keys = toxicity._bigram_key(toxicity._context_keys(keys, bigrams), keys)[
        1::2
    ]
    assert np.isin(bigram_keys, language_model.pairs.index).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_edge_case_rows_are_scored_and_retained(spark, model, draw):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(draw, 50_000)]
    ]
    docs = documents(
        spark, [*rows, (1, "zork zork")], score="own", fit="own", margin="own"
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_rows(score_toxicity(docs, model), "score")
    )
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.where("doc_id IS NULL")
    )


@pytest.mark.parametrize(
    "examples", [[], [("quite fine", 0)]], ids=["none", "one class"]
)
def test_predicts_benign_when_trained_without_toxic_examples(spark, examples):
    model = train_toxicity(spark.createDataFrame(examples, "text string, toxic int"))
    docs = documents(spark, enumerate(["", "quite fine", "zork"]))
    assert collect_sorted_rows(score_toxicity(docs, model), "predicted") == [(0,)] * 3
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_join_labels_deduplicates_and_prefers_toxic_label(spark):
    rows = [(1, 0), (1, 1), (2, None), (None, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    docs = documents(spark, [(1, "a"), (2, "b"), (None, "c")], toxic="own")
    assert collect_sorted_rows(join_labels(docs, labels_df)) == [("a", 1)]


def test_held_out_recall_and_false_positive_rate(spark):
    labels_df = queries.read_table(spark, data_dir("sf0.1"), "labels")
    scored_df = queries.toxicity_scores(spark, data_dir("sf0.1")).where("held_out")
    predictions = scored_df.join(labels_df, "doc_id").toPandas()
    assert predictions.predicted[predictions.toxic == 1].mean() > 0.9
    assert predictions.predicted[predictions.toxic == 0].mean() < 0.01
