"""Classify toxicity with two Kneser-Ney language models, trained on toxic and on ordinary text.

Each model backs off from bigram to unigram, then to stem, and finally to a shared distribution.
The lower orders use continuation counts: a word counts once per distinct preceding word, and that
count is split between the classes in proportion to the bigram's occurrences.

A class keeps its own discounted count only for discriminative n-grams. All other counts are pooled
in the shared distribution, so a rare n-gram is equally likely under both models and adds no noise
to the signal from the few informative words.

The models are estimated as Spark tables that grow with the corpus. They are broadcast for scoring
if their row counts allow it. Otherwise, whatever is not broadcast is joined to the texts' bigrams.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.numbers import zero_if_null
from wardstar.llm.arrays import mix_bits
from wardstar.llm.frames import (
    with_node_id,
    restore_input_columns,
    salt_column,
    nest_input_columns,
    stored,
    join_lookup,
)
from wardstar.llm.tasks import Columns, make_arrow_udf, map_partitions, map_slices
from wardstar.llm.words import Words
from wardstar.operators import joins
from wardstar.operators.skew import hot_keys, salted_join

_CLASSES = ["ordinary", "toxic"]
_USES = ["ordinary_uses", "toxic_uses"]

_DISCOUNT = 0.75
_STEM_LETTERS = 5

# A word key holds the stem hash in its high bits and the word hash in its low bits. The word's
# context key is the low bits of its word key.
_STEM_BITS, _WORD_BITS, _CONTEXT_BITS = 28, 20, 24

# The shared distribution's reserved mass is spread over the vocabulary plus this many unseen words.
_UNSEEN_WORDS = 2**18

# If the vocabulary is too large to broadcast, this many of the most probable words (the head) are
# scored in memory and the rest (the tail) with a join.
_HEAD_WORDS = 500_000

# Join keys for each language model table.
_KEYS = {
    "pairs": ["previous", "word"],
    "contexts": ["previous"],
    "words": ["word"],
    "stems": ["stem"],
}

# An n-gram is discriminative if it shifts the odds by more than this factor, with a G statistic at
# least this high (p = 1e-4). Smaller shifts reflect differences in language and topic.
_LEAST_ODDS_RATIO, _SIGNIFICANT = 2, 15

# Margins are measured in hundredths of a nat per word and clipped to this magnitude.
_MARGIN_SCALE, _WIDEST_MARGIN = 100, 100


@dataclass(frozen=True)
class KneserNey:
    """In-memory Kneser-Ney models for both classes.

    Attributes:
        pairs: Per-class discounted probability of each discriminative bigram, by bigram key.
        contexts: Per-class probability mass assigned to those bigrams, by context key.
        words: Per-class discounted probability (0 unless discriminative) and shared probability of
            every vocabulary word, by word key.
        stems: Additional per-class weight on a word's shared probability, by discriminative stem.
        backoff: Per-class backoff weight for the shared distribution.
        unseen: Probability of an out-of-vocabulary word in the shared distribution.
    """

    pairs: pd.DataFrame
    contexts: pd.DataFrame
    words: pd.DataFrame
    stems: pd.DataFrame
    backoff: np.ndarray
    unseen: float

    def probabilities(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return P(word | previous) for each word, with one column per class."""
        class_prob, shared_prob = np.split(_look_up(self.words, word), [2], axis=1)
        shared_prob = np.where(shared_prob > 0, shared_prob, self.unseen)
        unigram_prob = (
            class_prob
            + (self.backoff + _look_up(self.stems, word >> _WORD_BITS)) * shared_prob
        )
        bigram_prob = _look_up(self.pairs, _bigram_key(previous, word))
        return bigram_prob + (1 - _look_up(self.contexts, previous)) * unigram_prob

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and per-class mean log-probability."""
        words, keys = _compute_word_keys(texts)
        means = self.mean_logs(words, keys)
        return pa.StructArray.from_arrays([words.counts, *means], ["words", *_CLASSES])

    def mean_logs(self, words: Words, keys: np.ndarray) -> list[np.ndarray]:
        """Return, for each class, the mean log-probability of each text's words."""
        log_probs = np.log(self.probabilities(_context_keys(keys, words), keys))
        n_texts = len(words.counts)
        text_idx = np.repeat(np.arange(n_texts), words.counts)
        return [
            np.bincount(text_idx, log_prob, n_texts) / np.maximum(words.counts, 1)
            for log_prob in log_probs.T
        ]


@dataclass(frozen=True)
class DistributedKneserNey:
    """Equivalent of ``KneserNey`` backed by materialized Spark ``tables`` of any size."""

    tables: dict[str, DataFrame]
    backoff: np.ndarray
    unseen: float

    def fetched_if_small(self) -> "KneserNey | StoredKneserNey":
        """Collect the models to the driver if every table is small enough to broadcast."""
        if not all(map(_is_broadcastable, self.tables.values())):
            return self
        collected = {}
        for name, table in self.tables.items():
            pdf = table.toArrow().to_pandas()
            keys = [pdf.pop(key).to_numpy() for key in _KEYS[name]]
            collected[name] = pdf.set_axis(
                _bigram_key(*keys) if name == "pairs" else keys[0]
            )
        return KneserNey(**collected, backoff=self.backoff, unseen=self.unseen)

    def for_margins(self) -> "KneserNey | StoredKneserNey":
        """Return the cheapest models that preserve each text's log-likelihood ratio.

        For a word outside ``_decisive``, the shared probability is a common factor and cancels out.
        """
        return self._head.value if self._head_decides else self

    @property
    def _head_decides(self) -> bool:
        return self._decisive is not None and self._head.value is not None

    @cached_property
    def _decisive(self) -> DataFrame | None:
        """Words that are discriminative or end a discriminative bigram.

        None if there are too many to broadcast together with the head words.
        """
        words = self.tables["words"]
        is_discriminative = F.col("ordinary") + F.col("toxic") > 0
        bigram_end_keys = self.tables["pairs"].select("word")
        bigram_end_words = joins.semi_join_keys(
            words.where(~is_discriminative), bigram_end_keys, "word"
        )
        decisive_words = stored(
            words.where(is_discriminative).unionByName(bigram_end_words)
        )
        return (
            decisive_words
            if decisive_words.count() + _HEAD_WORDS <= joins.BROADCAST_ROWS
            else None
        )

    @cached_property
    def _head(self) -> Broadcast:
        """Broadcast models restricted to the most probable words and those in ``_decisive``.

        The broadcast value is None if any resulting table is too large to broadcast.
        """
        words, head = self.tables["words"], None
        if all(
            _is_broadcastable(table)
            for table in self.tables.values()
            if table is not words
        ):
            total_prob = F.col("ordinary") + F.col("toxic") + F.col("shared")
            tail_fraction = min(max(1 - _HEAD_WORDS / max(words.count(), 1), 0.0), 1.0)
            (threshold,) = words.agg(
                F.percentile_approx(total_prob, tail_fraction)
            ).first()
            head_words = words.where(total_prob > F.lit(threshold))
            if self._decisive is not None:
                head_words = head_words.unionByName(
                    self._decisive.where(total_prob <= F.lit(threshold))
                )
            head = replace(
                self, tables=self.tables | {"words": head_words}
            ).fetched_if_small()
        sc = words.sparkSession.sparkContext
        return sc.broadcast(head if isinstance(head, KneserNey) else None)

    def log_likelihoods(self, texts: DataFrame) -> DataFrame:
        """Return a ``fit`` struct per ``digest``: word count and per-class mean log-probability."""
        texts = texts.select("digest", "text")
        return (
            self._joining_words(texts)
            if self._head_decides
            else self._joining_pairs(texts)
        )

    def _joining_words(self, texts: DataFrame) -> DataFrame:
        """Score tail words as unseen, then join the vocabulary to correct for the known ones."""
        schema = (
            "digest binary, words long, ordinary double, toxic double, rare array<long>"
        )
        head_scores = with_node_id(
            map_slices(texts, partial(_score_with_head, self._head), schema)
        )
        tail_words = head_scores.select("node", F.explode("rare").alias("word"))
        vocabulary = self.tables["words"].select("word", "shared")
        skewed_keys = hot_keys(tail_words, "word")
        joined = salted_join(
            tail_words,
            vocabulary.hint("merge"),
            "word",
            skewed_keys,
            by="node",
            how="left",
        )
        # Most tail words have the minimum probability, so only the rest are aggregated per text.
        neutral_words = self.tables["words"].where("ordinary + toxic = 0")
        min_prob = neutral_words.agg(F.min("shared")).first()[0] or self.unseen
        ratio = F.coalesce("shared", F.lit(self.unseen)) / min_prob
        # Sum as decimals so the result does not depend on row order.
        total = F.sum(F.log(ratio).cast("decimal(18, 14)")).cast("double")
        corrections = stored(
            joined.where(ratio != 1).groupBy("node").agg(total.alias("gain"))
        )
        correction = F.size("rare") * math.log(min_prob / self.unseen) + zero_if_null(
            "gain"
        )
        means = {
            name: F.col(name) + correction / F.greatest("words", F.lit(1))
            for name in _CLASSES
        }
        scores = head_scores.join(
            F.broadcast(corrections) if _is_broadcastable(corrections) else corrections,
            "node",
            "left",
        )
        scores = scores.withColumns(means).dropDuplicates(["digest"])
        return scores.select("digest", F.struct("words", *_CLASSES).alias("fit"))

    def _joining_pairs(self, texts: DataFrame) -> DataFrame:
        """Score bigrams that end in a tail word by joining them to every model table."""
        schema = "digest binary, word long, previous int, uses long, ordinary double, toxic double"
        partials = map_partitions(
            texts, partial(_count_tail_bigrams, self._head), schema
        )
        partials = stored(partials.dropDuplicates(["digest", "word", "previous"]))
        bigrams = partials.where("word IS NOT NULL")
        joined = bigrams = bigrams.withColumns(
            {"stem": _stem_key(), "salt": salt_column(bigrams, "digest")}
        )
        for name, table in self.tables.items():
            keys = _KEYS[name]
            lookup = table.select(
                *keys, F.struct(*table.drop(*keys).columns).alias(name)
            )
            if _is_broadcastable(table):
                joined = joined.join(F.broadcast(lookup), keys, "left")
            else:
                salted_lookup = (
                    bigrams.select(*keys, "salt").distinct().join(lookup, keys)
                )
                joined = joined.join(salted_lookup, [*keys, "salt"], "left")

        means = []
        for name, backoff in zip(_CLASSES, self.backoff.tolist()):
            bigram_prob, context_mass, class_prob, stem_weight = (
                zero_if_null(F.col(table)[name]) for table in _KEYS
            )
            unigram_prob = class_prob + (backoff + stem_weight) * F.coalesce(
                "words.shared", F.lit(self.unseen)
            )
            joined = joined.withColumn(
                name,
                F.col("uses") * F.log(bigram_prob + (1 - context_mass) * unigram_prob),
            )
            # Sum as decimals so the result does not depend on row order.
            total = F.sum(F.col(name).cast("decimal(28, 14)")).cast("double")
            means.append((total / F.greatest(F.sum("uses"), F.lit(1))).alias(name))
        scored = joined.select(*partials.columns).union(partials.where("word IS NULL"))
        fit = F.struct(F.sum("uses").alias("words"), *means)
        return scored.groupBy("digest").agg(fit.alias("fit"))


@dataclass(frozen=True)
class ToxicityModel:
    """Language models, prior log-odds of toxicity, and logistic calibration of the margin."""

    language: KneserNey | DistributedKneserNey
    prior: float
    slope: float = 1.0
    intercept: float = 0.0


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to their ``toxic`` label on ``doc_id``. Conflicting labels resolve to toxic."""
    resolved_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return join_lookup(
        docs.select("doc_id", "text"), resolved_labels, ["doc_id"], "text"
    ).drop("doc_id")


def train_toxicity(examples: DataFrame) -> ToxicityModel:
    """Train on examples with ``text`` and ``toxic`` columns, ignoring unlabelled rows.

    With no toxic examples, the model predicts nothing as toxic. A model too large to broadcast is
    backed by scratch tables, so it is only valid within the scratch scope in which it was trained.
    """
    examples = examples.select("text", F.col("toxic").cast("boolean")).dropna(
        subset="toxic"
    )
    text_bytes = F.octet_length("text")
    is_toxic = F.col("toxic")
    class_bytes = examples.agg(
        _sum_or_zero(F.when(~is_toxic, text_bytes)),
        _sum_or_zero(F.when(is_toxic, text_bytes)),
    )
    toxic_prior = _toxic_prior(*class_bytes.first())
    counts = stored(_count_ngrams(examples, toxic_prior))
    language = _estimate_kneser_ney(
        counts, _select_discriminative_bigrams(examples, counts, toxic_prior)
    ).fetched_if_small()
    model = ToxicityModel(language, prior=math.log(toxic_prior / (1 - toxic_prior)))
    margin_model = (
        language.for_margins()
        if isinstance(language, DistributedKneserNey)
        else language
    )
    labelled = examples.withColumnRenamed("toxic", "label")
    margins = _with_margin(labelled, replace(model, language=margin_model))
    histogram = margins.groupBy(
        F.round("margin", 1), F.col("label").cast("int")
    ).count()
    slope, intercept = _fit_logistic(histogram.collect())
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted``, and each class's mean log-likelihood per word.

    Only ``text`` is read. A text with no words is scored from the prior alone.
    """
    margins = _with_margin(nest_input_columns(docs, text=F.col("text")), model)
    score = 1 / (1 + F.exp(-model.slope * F.col("margin") - model.intercept))
    output_columns = {"score": score, "predicted": (score >= 0.5).cast("int")}
    output_columns |= {
        f"{name}_log_likelihood": F.col("fit")[name] for name in _CLASSES
    }
    return restore_input_columns(margins.withColumns(output_columns), *output_columns)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the remaining rows unchanged."""
    scored = score_toxicity(nest_input_columns(docs, text=F.col("text")), model)
    return restore_input_columns(scored.where("predicted = 0"))


def _with_log_likelihoods(
    df: DataFrame, language: KneserNey | DistributedKneserNey
) -> DataFrame:
    fit_type = "struct<words: bigint, ordinary: double, toxic: double>"
    if isinstance(language, DistributedKneserNey):
        df = df.withColumn("digest", F.unhex(F.md5("text")))
        scores = stored(language.log_likelihoods(df))
        joined = df.join(
            F.broadcast(scores) if _is_broadcastable(scores) else scores,
            "digest",
            "left",
        )
        empty_fit = F.struct(*[F.lit(0)] * 3).cast(fit_type)
        return joined.withColumn("fit", F.coalesce("fit", empty_fit)).drop("digest")
    broadcast_model = df.sparkSession.sparkContext.broadcast(language)
    log_likelihoods_udf = make_arrow_udf(
        lambda texts: broadcast_model.value.log_likelihoods(texts), fit_type
    )
    return df.withColumn("fit", log_likelihoods_udf("text"))


def _with_margin(df: DataFrame, model: ToxicityModel) -> DataFrame:
    prior_per_word = model.prior / F.greatest("fit.words", F.lit(1))
    margin = _MARGIN_SCALE * (
        F.col("fit.toxic") - F.col("fit.ordinary") + prior_per_word
    )
    clipped_margin = F.least(
        F.greatest(margin, F.lit(-_WIDEST_MARGIN)), F.lit(_WIDEST_MARGIN)
    )
    return _with_log_likelihoods(df, model.language).withColumn(
        "margin", clipped_margin
    )


def _count_ngrams(examples: DataFrame, toxic_prior: float) -> DataFrame:
    """Aggregate occurrence and continuation counts by word.

    ``previous`` is kept only for bigrams that could be discriminative, and is null otherwise.
    """
    bigrams = (
        map_slices(
            examples, _extract_bigrams, "word bigint, previous int, toxic boolean"
        )
        .groupBy("word", "previous")
        .agg(
            F.count_if(~F.col("toxic")).alias("ordinary_uses"),
            F.count_if("toxic").alias("toxic_uses"),
        )
    )
    occurrences = F.col("ordinary_uses") + F.col("toxic_uses")
    toxic_fraction = F.col("toxic_uses") / occurrences
    # Upper-bound the G statistic: a bigram has at most one distinct context per occurrence, and at
    # least one in each class where it occurs.
    fraction_bounds = toxic_fraction, F.sign("toxic_uses") / occurrences
    max_g_stat = F.greatest(
        *(
            _g_statistic(fraction, occurrences, toxic_prior)
            for fraction in fraction_bounds
        )
    )
    candidate_context = F.when(max_g_stat >= _SIGNIFICANT, F.col("previous"))
    return bigrams.groupBy("word", candidate_context.alias("previous")).agg(
        *[F.sum(name).alias(name) for name in _USES],
        F.count("*").alias("continuations"),
        # Sum as integer thousandths so the result does not depend on row order.
        (F.sum(F.round(1000 * toxic_fraction).cast("bigint")) / 1000).alias("toxic"),
    )


def _select_discriminative_bigrams(
    examples: DataFrame, counts: DataFrame, toxic_prior: float
) -> DataFrame:
    """Select bigrams by a G-test on distinct preceding words, so duplicates add no evidence."""
    join_keys = _KEYS["pairs"]
    candidates = counts.where("previous IS NOT NULL").select(*join_keys, *_USES)
    bigram_contexts = map_slices(
        examples, _extract_bigram_contexts, "word bigint, previous int, setting int"
    )
    context_counts = (
        join_lookup(
            bigram_contexts, candidates.select(*join_keys), join_keys, "setting"
        )
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("settings"),
            F.sum(F.col("setting") % 2).alias("toxic_settings"),
        )
    )
    raw_toxic_fraction = F.col("toxic_uses") / (
        F.col("ordinary_uses") + F.col("toxic_uses")
    )
    toxic_fraction = F.least(
        raw_toxic_fraction, F.col("toxic_settings") / F.col("settings")
    )
    g_stat = _g_statistic(toxic_fraction, F.col("settings"), toxic_prior)
    return stored(
        candidates.join(context_counts, join_keys).where(g_stat >= _SIGNIFICANT)
    )


def _estimate_kneser_ney(
    counts: DataFrame, discriminative_bigrams: DataFrame
) -> DistributedKneserNey:
    """Select discriminative words and stems, passing leftover mass to the next backoff level."""
    counts = counts.withColumn("ordinary", F.col("continuations") - F.col("toxic"))
    vocabulary = stored(counts.groupBy("word").agg(*_rounded_sums(*_CLASSES, *_USES)))
    n_words, *totals = vocabulary.agg(F.count("*"), *_rounded_sums(*_CLASSES)).first()
    combined_count = F.col("ordinary") + F.col("toxic")
    is_discriminative = (
        _g_statistic(
            F.col("toxic") / combined_count, combined_count, _toxic_prior(*totals)
        )
        >= _SIGNIFICANT
    )

    class_counts = {f"own_{name}": F.col(name) for name in _CLASSES}
    retained_count = F.col("own_ordinary") + F.col("own_toxic")
    words = vocabulary.withColumns(
        {
            name: F.when(is_discriminative, _apply_discount(count)).otherwise(0)
            for name, count in class_counts.items()
        }
    )
    stems = stored(
        words.groupBy(_stem_key().alias("stem"))
        .agg(*_rounded_sums(*_CLASSES, *class_counts))
        .where(is_discriminative)
        .withColumn("rest", combined_count - retained_count)
        .withColumns(
            {
                name: _apply_discount(count - F.col(name))
                for name, count in class_counts.items()
            }
        )
    )
    retained_totals = np.array(
        words.select(*class_counts)
        .union(stems.select(*class_counts))
        .agg(*_rounded_sums(*class_counts))
        .first()
    )

    reserved_mass = _DISCOUNT * n_words + 1
    shared_total = float(sum(totals) + reserved_mass - retained_totals.sum())
    unseen_prob = reserved_mass / (n_words + _UNSEEN_WORDS) / shared_total
    backoff = 1 - retained_totals / np.add(totals, 1)
    word_probs, stem_weights = [], []
    for name, total, weight in zip(_CLASSES, totals, backoff.tolist()):
        class_prob = F.col(f"own_{name}") / (total + 1)
        word_probs.append(class_prob.alias(name))
        stem_weights.append(
            (
                (class_prob * shared_total - retained_count * weight) / F.col("rest")
            ).alias(name)
        )
    shared_prob = (combined_count - retained_count) / shared_total + unseen_prob
    tables = {
        "words": words.select("word", *word_probs, shared_prob.alias("shared")),
        "stems": stems.select("stem", *stem_weights),
    }
    return DistributedKneserNey(
        _build_bigram_tables(discriminative_bigrams, vocabulary) | tables,
        backoff,
        unseen_prob,
    )


def _build_bigram_tables(
    discriminative_bigrams: DataFrame, vocabulary: DataFrame
) -> dict[str, DataFrame]:
    class_counts = dict(zip(_CLASSES, map(F.col, _USES)))
    context_key = (F.col("word") % 2**_CONTEXT_BITS).cast("int").alias("previous")
    totals = [
        F.greatest(F.sum(count), F.lit(1)).alias(name)
        for name, count in class_counts.items()
    ]
    context_totals = vocabulary.groupBy(context_key).agg(*totals)
    bigrams = discriminative_bigrams.select("previous", "word", *_USES)
    bigrams = stored(join_lookup(bigrams, context_totals, ["previous"], "word"))
    discounted_counts = {
        name: _apply_discount(count) for name, count in class_counts.items()
    }
    bigram_probs = [
        (count / F.col(name)).alias(name) for name, count in discounted_counts.items()
    ]
    context_masses = [
        (F.sum(count) / F.max(name)).alias(name)
        for name, count in discounted_counts.items()
    ]
    return {
        "pairs": bigrams.select("previous", "word", *bigram_probs),
        "contexts": bigrams.groupBy("previous").agg(*context_masses),
    }


def _g_statistic(toxic_fraction: Column, size: Column, toxic_prior: float) -> Column:
    """Return the G statistic of a toxic fraction against the nearest non-discriminative value."""
    low, high = (
        toxic_prior * odds_ratio / (1 + toxic_prior * (odds_ratio - 1))
        for odds_ratio in (1 / _LEAST_ODDS_RATIO, _LEAST_ODDS_RATIO)
    )
    expected_fraction = F.least(F.greatest(toxic_fraction, F.lit(low)), F.lit(high))

    def kl_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    return (
        2
        * size
        * (
            kl_term(toxic_fraction, expected_fraction)
            + kl_term(1 - toxic_fraction, 1 - expected_fraction)
        )
    )


def _fit_logistic(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit an L2-regularized slope and intercept to (margin, label, count) by Newton's method."""
    # Two pseudo-observations make the prediction default to ordinary when there is no evidence.
    margins, labels, counts = np.array(
        [(0, 0, 1), (10, 1, 1), *sorted(histogram)], float
    ).T
    features = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    while True:
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            return tuple(weights.tolist())
        weights -= step / (1 + math.sqrt(gradient @ step))


def _extract_bigrams(batch: pa.RecordBatch) -> Columns:
    """Return every bigram with the label of its text."""
    words, keys = _compute_word_keys(batch["text"])
    toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), words.counts)
    return keys, _context_keys(keys, words), toxic


def _extract_bigram_contexts(batch: pa.RecordBatch) -> Columns:
    """Return each bigram's distinct contexts: the preceding word, with the label in the low bit."""
    words, keys = _compute_word_keys(batch["text"])
    toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), words.counts)
    previous = _context_keys(keys, words)
    labelled_context = _context_keys(previous, words) * 2 + toxic
    contexts = pa.table(
        {"word": keys, "previous": previous, "setting": labelled_context}
    )
    distinct = contexts.group_by(contexts.column_names, use_threads=False).aggregate([])
    return [distinct[name].combine_chunks() for name in contexts.column_names]


def _score_with_head(head: Broadcast, batch: pa.RecordBatch) -> Columns:
    """Score each text with the head model only, and list the text's tail words."""
    words, keys = _compute_word_keys(batch["text"])
    is_tail = head.value.words.index.get_indexer(keys) < 0
    text_idx = np.repeat(np.arange(len(batch)), words.counts)
    offsets = np.searchsorted(text_idx[is_tail], np.arange(len(batch) + 1)).astype(
        np.int32
    )
    tail_words = pa.ListArray.from_arrays(offsets, keys[is_tail])
    return batch["digest"], words.counts, *head.value.mean_logs(words, keys), tail_words


def _count_tail_bigrams(
    head: Broadcast, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Count each text's bigrams that end in a tail word.

    The other bigrams are scored with the head model and summed into one row with a null ``word``.
    """
    for batch in slices:
        words, keys = _compute_word_keys(batch["text"])
        previous, text_idx = _context_keys(keys, words), np.repeat(
            np.arange(len(batch)), words.counts
        )
        in_head, log_probs = np.zeros(len(keys), bool), np.zeros((0, 2))
        if head.value:
            in_head = head.value.words.index.get_indexer(keys) >= 0
            log_probs = np.log(
                head.value.probabilities(previous[in_head], keys[in_head])
            )
        head_sums = [
            np.bincount(text_idx[in_head], weights, len(batch))
            for weights in (None, *log_probs.T)
        ]
        yield batch["digest"], [None] * len(batch), [None] * len(batch), *head_sums

        tail = pa.table({"text": text_idx, "word": keys, "previous": previous}).filter(
            ~in_head
        )
        tail = tail.group_by(tail.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        text_idx, *bigram_columns = (
            tail[name].to_numpy() for name in ("text", "word", "previous", "count_all")
        )
        yield batch["digest"].take(text_idx), *bigram_columns, *np.zeros((2, len(tail)))


def _compute_word_keys(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words.of(pc.utf8_lower(texts), _is_word_byte)
    stem_ends = words.starts
    for _ in range(_STEM_LETTERS):
        lead_byte = words.data[stem_ends]
        char_width = (
            np.uint8(1)
            + (lead_byte >= 0xC0)
            + (lead_byte >= 0xE0)
            + (lead_byte >= 0xF0)
        )
        stem_ends = np.minimum(stem_ends + char_width, words.ends)
    stem_hashes = replace(words, ends=stem_ends).hashes() >> 64 - _STEM_BITS
    return words, (stem_hashes << _WORD_BITS | words.hashes() >> 64 - _WORD_BITS).view(
        np.int64
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Match a-z, digits, and all non-ASCII except the symbols in U+0080-00BF and U+2000-2FFF."""
    mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    for lead_byte, char_width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(char_width)] = False
    return mask


def _context_keys(keys: np.ndarray, words: Words) -> np.ndarray:
    """Return the context key of each word's predecessor, or 0 at the start of a text."""
    shifted = np.insert(keys % 2**_CONTEXT_BITS, 0, 0).astype(np.int32)
    shifted[words.offsets] = 0
    return shifted[:-1]


def _bigram_key(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return word ^ mix_bits(previous.astype(np.uint64)).view(np.int64)


def _look_up(table: pd.DataFrame, keys: np.ndarray) -> np.ndarray:
    return table.reindex(keys, fill_value=0.0).to_numpy(float)


def _stem_key() -> Column:
    return F.shiftright("word", _WORD_BITS)


def _apply_discount(count: Column) -> Column:
    return F.greatest(count - _DISCOUNT, F.lit(0))


def _is_broadcastable(table: DataFrame) -> bool:
    return table.count() <= joins.BROADCAST_ROWS


def _rounded_sums(*names: str) -> list[Column]:
    return [F.round(_sum_or_zero(F.col(name)), 3).alias(name) for name in names]


def _sum_or_zero(values: Column) -> Column:
    return zero_if_null(F.sum(values))


def _toxic_prior(ordinary: float, toxic: float) -> float:
    return (toxic + 1) / (ordinary + toxic + 2)
