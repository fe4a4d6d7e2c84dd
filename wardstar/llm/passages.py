"""Remove passages that are exact or near duplicates of text in an earlier document.

Seeds are short word n-grams selected by winnowing, which guarantees that two texts share a seed
wherever they share a slightly longer n-gram. Each seed is matched only to its first occurrence in
the corpus, so a passage found in a million documents produces a million matches. The matches for
each document pair are then chained and aligned against a short excerpt of the source around them.

The first document with a seed may contain only part of a passage. A window (an n-gram of the
minimum passage length) is therefore left unresolved if all its seeds are duplicates and the
alignments do not cover it. Unresolved windows are matched in full to their own first occurrence,
so no exact duplicate is missed.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ragged_indices,
    run_start_mask,
)
from wardstar.llm.chaining import Alignment, align_chain, build_chains, merge_seeds
from wardstar.llm.frames import (
    DOCUMENT_KEY_TYPE,
    NULL_ID_SENTINEL,
    document_key,
    restore_input_columns,
    nest_input_columns,
    stored,
    with_group_stats,
    join_lookup,
)
from wardstar.llm.tasks import Columns, make_arrow_udf, map_partitions, map_slices
from wardstar.llm.words import WHITE_SPACE, Words
from wardstar.operators.joins import prefilter_by_keys

# To limit skew, a frequently matched source is replicated to one task per this many matches.
MATCHES_PER_PART = 2**13

# Number of 64-bit cells in the bitmap of unresolved windows. A denser bitmap only lets more false
# positives through to the join.
_BITMAP_CELLS = 2**20

_PASSAGE = "struct<source_id: bigint, first_word: int, n_words: int, edits: int>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for detecting duplicate passages.

    Attributes:
        min_words: Minimum passage length in words.
        min_identity: Minimum fraction of a passage's words left after subtracting its edits.
        seed_words: Seed length in words. A passage is guaranteed to contain a seed if it has
            ``2 * seed_words - 2`` consecutive unchanged words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8

    def __post_init__(self):
        if not 2 <= 2 * self.seed_words - 2 <= self.min_words:
            raise ValueError(
                "seed_words must lie between 2 and half of min_words plus one"
            )
        if not 0.5 <= self.min_identity <= 1:
            raise ValueError("min_identity must lie between 0.5 and 1")

    @property
    def reach(self) -> int:
        """The maximum number of words an alignment may extend beyond its outermost seeds."""
        return self.min_words + self.seed_words


def cut_repeated_passages(
    docs: DataFrame, repetition: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a lower ``doc_id``.

    Word comparison is ASCII case-insensitive. A passage is removed with its trailing whitespace,
    or with its leading whitespace if it ends the text. Duplicates within a document are kept. Null
    ids sort last, rows with the same id and text count as one document, and null texts stay null.

    Every sequence of ``min_words`` words that appears verbatim in an earlier document is removed.
    An edited passage is aligned against the first document that contains its seeds.

    Returns:
        All input rows, with the detected ``passages`` (source id, first word, word count and edit
        count) and the number of ``removed_words``.
    """
    keyed = nest_input_columns(docs, key=document_key(), text=F.col("text"))
    texts = keyed.select("key", "text")
    excerpts = _attach_source_excerpts(
        stored(_find_seed_matches(texts, repetition)), texts, repetition
    )
    excerpts_by_doc = (
        stored(excerpts)
        .groupBy("key")
        .agg(F.collect_list(F.struct("source", "seeds", "words")).alias("evidence"))
    )
    aligned = stored(_align_candidates(texts.join(excerpts_by_doc, "key"), repetition))
    duplicates = (
        aligned.select("key", "passages")
        .dropDuplicates(["key"])
        .join(_find_window_matches(aligned, texts, repetition), "key", "left")
        .filter("size(passages) > 0 OR windows IS NOT NULL")
    )
    remove_passages_udf = make_arrow_udf(
        partial(_remove_passages_from_texts, repetition),
        f"struct<text: string, passages: array<{_PASSAGE}>, removed_words: bigint>",
    )
    text_to_clean = F.when(F.isnotnull("passages"), F.col("text"))
    joined = keyed.join(stored(duplicates), "key", "left")
    joined = joined.withColumn(
        "cut", remove_passages_udf(text_to_clean, "passages", "windows")
    )
    output_cols = {
        "text": F.coalesce("cut.text", "text"),
        "passages": F.col("cut.passages"),
        "removed_words": F.col("cut.removed_words"),
    }
    return restore_input_columns(joined.withColumns(output_cols), *output_cols)


def _find_seed_matches(texts: DataFrame, repetition: PassageDedupConfig) -> DataFrame:
    """For each document and ``source``, collect the ``seeds`` that first occur in that source.

    Only a seed's first occurrence in each slice (the leader) is shuffled by seed. The others are
    joined to their leader afterwards, so that a frequent seed does not send them all to one task.
    """
    schema = f"seed bigint, key {DOCUMENT_KEY_TYPE}, at int, leader bigint, is_followed boolean"
    seeds = stored(map_slices(texts, partial(_extract_seeds, repetition), schema))
    seed_window = Window.partitionBy("seed").orderBy("key.id", "key.variant", "at")
    running_window = seed_window.rowsBetween(Window.unboundedPreceding, 0)
    source_cols = {
        "source": F.first("key").over(running_window),
        "source_at": F.first("at").over(running_window),
    }
    leaders = seeds.filter("leader IS NULL").drop("leader").withColumns(source_cols)
    leaders = stored(leaders.filter("is_followed OR source != key"))
    leader_sources = leaders.filter("is_followed").select(
        "seed", F.col("key.id").alias("leader"), *source_cols
    )
    followers = seeds.join(leader_sources.distinct(), ["seed", "leader"]).drop("leader")
    return (
        leaders.unionByName(followers)
        .filter("source != key")
        .groupBy("key", "source")
        .agg(F.collect_set(F.struct("at", "source_at")).alias("seeds"))
    )


def _attach_source_excerpts(
    matches: DataFrame, texts: DataFrame, repetition: PassageDedupConfig
) -> DataFrame:
    """Attach to each match the source ``words`` within alignment range of its seeds."""
    num_salts = F.ceil(F.col("asked") / MATCHES_PER_PART)
    requests = (
        with_group_stats(matches, ["source"], "key", asked=(F.sum, F.size("seeds")))
        .groupBy("source", F.pmod(F.hash("key"), num_salts).alias("part"))
        .agg(F.collect_list(F.struct("key", "seeds")).alias("requests"))
    )
    match_counts = matches.groupBy("source").agg(F.sum(F.size("seeds")).alias("asked"))
    salted_sources = (
        prefilter_by_keys(texts.toDF("source", "text"), matches, "source")
        .dropDuplicates(["source"])
        .join(match_counts, "source")
        .select(
            "source",
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("part"),
            "text",
        )
    )
    schema = f"key {DOCUMENT_KEY_TYPE}, source bigint, seeds binary, words binary"
    extract_excerpts = partial(_extract_excerpts, repetition)
    return map_partitions(
        salted_sources.join(requests, ["source", "part"]), extract_excerpts, schema
    )


def _align_candidates(
    candidates: DataFrame, repetition: PassageDedupConfig
) -> DataFrame:
    """Return each text's aligned ``passages`` and its unresolved windows (``open``)."""
    windows_type = "array<struct<hash: bigint, at: bigint>>"
    schema = f"key {DOCUMENT_KEY_TYPE}, passages array<{_PASSAGE}>, open {windows_type}"
    return map_slices(candidates, partial(_align_slice, repetition), schema)


def _find_window_matches(
    aligned: DataFrame, texts: DataFrame, repetition: PassageDedupConfig
) -> DataFrame:
    """For each document, collect the unresolved ``windows`` that first occur in another one."""
    unresolved = aligned.select("key", F.inline("open"))
    extract_windows = partial(
        _extract_candidate_windows, repetition, _broadcast_window_bitmap(unresolved)
    )
    first_occurrences = (
        map_slices(
            texts,
            extract_windows,
            f"hash bigint, source {DOCUMENT_KEY_TYPE}, source_at int",
        )
        .groupBy("hash")
        .agg(F.min(F.struct("source", "source_at")).alias("origin"))
    )
    window_match = F.struct(
        "origin.source.id", "origin.source.variant", "at", "origin.source_at"
    )
    return (
        join_lookup(unresolved, first_occurrences, ["hash"], "key")
        .filter("origin.source != key")
        .groupBy("key")
        .agg(F.collect_set(window_match).alias("windows"))
    )


def _broadcast_window_bitmap(windows: DataFrame) -> Broadcast:
    """Broadcast a bitmap of ``hash`` values: the low six bits index the bit, the next the cell."""
    cell = F.pmod(F.shiftright("hash", 6), F.lit(_BITMAP_CELLS)).alias("cell")
    bits = F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits")
    cells = windows.groupBy(cell).agg(bits).toArrow()
    bitmap = np.zeros(_BITMAP_CELLS, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitmap)


def _extract_candidate_windows(
    repetition: PassageDedupConfig, bitmap: Broadcast, batch: pa.RecordBatch
) -> Columns:
    """Return the windows that pass the bitmap filter and so may be unresolved in some document."""
    words = Words.of(batch["text"])
    hashes, offsets = words.shingles(repetition.min_words)
    hashes = hashes.view(np.int64)
    cells = bitmap.value
    hits = np.flatnonzero(cells[hashes >> 6 & len(cells) - 1] >> (hashes & 63) & 1)
    text_index = np.searchsorted(offsets, hits, "right") - 1
    is_full_window = words.counts[text_index] >= repetition.min_words
    hits = hits[is_full_window]
    text_index = text_index[is_full_window]
    return hashes[hits], batch["key"].take(text_index), hits - offsets[text_index]


def _extract_seeds(repetition: PassageDedupConfig, batch: pa.RecordBatch) -> Columns:
    """Return each seed with the id of its leader in the slice, or null if it is the leader."""
    words = Words.of(batch["text"])
    hashes, offsets = words.shingles(repetition.seed_words)
    text_index, positions = ragged_indices(np.diff(offsets))
    # The winnowing window is shorter than a seed, so some seed spans every pair of adjacent words.
    is_seed = _is_window_minimum(hashes, text_index, repetition.seed_words - 1)
    is_seed &= (
        words.counts[text_index] >= repetition.min_words * repetition.min_identity
    )
    seeds = hashes[is_seed].view(np.int64)
    keys = batch["key"].take(text_index[is_seed])
    positions = positions[is_seed]
    ids, variants = (field.to_numpy() for field in keys.flatten())
    order = np.lexsort((variants, ids, seeds))
    is_leader = run_start_mask(seeds[order])
    leader_ids = ids[order][is_leader][np.cumsum(is_leader) - 1]
    is_followed = is_leader & ~np.roll(is_leader, -1)
    inverse = np.argsort(order)
    return (
        seeds,
        keys,
        positions,
        pa.array(leader_ids[inverse], mask=is_leader[inverse]),
        is_followed[inverse],
    )


def _is_window_minimum(values: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the values that are the minimum of a sliding window within one text."""
    num_windows = len(values) - width + 1
    if num_windows <= 0:
        return np.zeros(len(values), bool)
    minima = reduce(
        np.minimum, (values[shift : shift + num_windows] for shift in range(width))
    )
    minima = np.pad(minima * (text[:num_windows] == text[width - 1 :]), width - 1)
    shifted_minima = (minima[shift : shift + len(values)] for shift in range(width))
    return values == reduce(np.maximum, shifted_minima)


def _extract_excerpts(
    repetition: PassageDedupConfig, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Extract the source words within ``reach`` of a seed and reindex the seeds to the excerpt."""
    for batch in slices:
        words = Words.of(batch["text"])
        sources = np.split(words.hashes().astype(np.uint32), words.offsets[1:-1])
        seeds, excerpts = [], []
        for source, requests in zip(sources, batch["requests"], strict=True):
            for request in requests.values.field("seeds"):
                positions, source_positions = (
                    field.to_numpy() for field in request.values.flatten()
                )
                excerpt_positions = _positions_near_seeds(
                    np.sort(source_positions), len(source), repetition
                )
                seeds.append(
                    np.array(
                        [
                            positions,
                            np.searchsorted(excerpt_positions, source_positions),
                        ],
                        np.int32,
                    ).T.tobytes()
                )
                excerpts.append(source[excerpt_positions].tobytes())
        source_ids = np.repeat(
            batch["source"].field("id"), batch["requests"].value_lengths()
        )
        yield batch["requests"].flatten().field("key"), source_ids, seeds, excerpts


def _positions_near_seeds(
    seeds: np.ndarray, size: int, repetition: PassageDedupConfig
) -> np.ndarray:
    ends = np.minimum(seeds + repetition.seed_words + repetition.reach, size)
    starts = np.maximum(seeds - repetition.reach, np.concatenate([[0], ends[:-1]]))
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def _align_slice(repetition: PassageDedupConfig, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    texts = np.split(words.hashes().astype(np.uint32), words.offsets[1:-1])
    passages, window_starts = [], []
    for hashes, sources in zip(texts, batch["evidence"].to_pylist(), strict=True):
        removed = np.zeros(len(hashes), bool)
        passages.append(
            _mark_removed(
                _iter_alignments(repetition, hashes, sources, removed), removed
            )
        )
        window_starts.append(_find_unresolved_windows(repetition, sources, removed))
    counts = np.array([len(starts) for starts in window_starts])
    positions = np.concatenate(window_starts)
    hashes = np.zeros(0, np.int64)
    if len(positions):
        hashes, offsets = Words.of(batch["text"].filter(counts > 0)).shingles(
            repetition.min_words
        )
        hashes = hashes[np.repeat(offsets[:-1], counts[counts > 0]) + positions].view(
            np.int64
        )
    windows = pa.StructArray.from_arrays([hashes, positions], ["hash", "at"])
    return batch["key"], passages, to_list_array(windows, lengths_to_offsets(counts))


def _find_unresolved_windows(
    repetition: PassageDedupConfig, sources: list[dict], removed: np.ndarray
) -> np.ndarray:
    """Return the starts of windows that are not fully removed and may be in an earlier document.

    A window can only be a duplicate if every winnowing window in it has a seed with an earlier
    source.
    """
    seeds = np.frombuffer(b"".join(source["seeds"] for source in sources), np.int32)[
        ::2
    ]
    width = repetition.seed_words - 1
    ngrams_per_window = repetition.min_words - repetition.seed_words + 1
    if (
        len(removed) < repetition.min_words
        or len(seeds) < ngrams_per_window // width
        or removed.all()
    ):
        return np.zeros(0, np.int64)
    matched = np.bincount(seeds, minlength=len(removed))[: len(removed) - width]
    unmatched = _moving_sums(
        _moving_sums(matched, width) == 0, ngrams_per_window - width + 1
    )
    return np.flatnonzero(
        (unmatched == 0) & (_moving_sums(~removed, repetition.min_words) > 0)
    )


def _moving_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[width:] - prefix_sums[:-width]


def _remove_passages_from_texts(
    repetition: PassageDedupConfig,
    texts: pa.Array,
    aligned: pa.Array,
    matches: pa.Array,
) -> list[tuple]:
    """Return each row's cleaned text (null if unchanged), passages and removed word count."""
    words, results = Words.of(texts), []
    for row, (aligned_passages, windows) in enumerate(
        zip(aligned.to_pylist(), matches.to_pylist())
    ):
        word_range = slice(words.offsets[row], words.offsets[row + 1])
        removed = np.zeros(word_range.stop - word_range.start, bool)
        passages = [tuple(passage.values()) for passage in aligned_passages or ()]
        for _, start, length, _ in passages:
            removed[start : start + length] = True
        if windows:
            passages += _mark_removed(
                _iter_exact_repeats(repetition, windows, removed), removed
            )
        starts = words.starts[word_range] - words.text_starts[row]
        cleaned = (
            _drop_removed_words(texts[row].as_buffer(), starts, removed)
            if passages
            else None
        )
        results.append(
            (
                cleaned,
                sorted(passages, key=lambda passage: passage[1]),
                int(removed.sum()),
            )
        )
    return results


def _mark_removed(
    alignments: Iterator[tuple[int, Alignment]], removed: np.ndarray
) -> list[tuple]:
    """Mark each alignment's words in ``removed`` before consuming the next; return the passages."""
    passages = []
    for source, (start, end, edits) in alignments:
        removed[start:end] = True
        passages.append(
            (None if source == NULL_ID_SENTINEL else source, start, end - start, edits)
        )
    return passages


def _iter_exact_repeats(
    repetition: PassageDedupConfig, windows: list[dict], removed: np.ndarray
) -> Iterator[tuple[int, Alignment]]:
    """Merge windows into runs and yield those not covered by ``removed`` and the next run."""
    by_source = defaultdict(list)
    for window in windows:
        by_source[window["id"], window["variant"]].append(
            (window["at"], window["source_at"])
        )
    runs = sorted(
        (run.at, run.end, source)
        for (source, _), positions in by_source.items()
        for run in merge_seeds(positions, repetition.min_words)
    )
    for (start, end, source), (next_start, next_end, _) in zip(
        runs, [*runs[1:], (0, 0, None)]
    ):
        if not removed[start : min(next_start, end) if next_end >= end else end].all():
            yield source, Alignment(start, end, 0)


def _iter_alignments(
    repetition: PassageDedupConfig,
    hashes: np.ndarray,
    sources: list[dict],
    removed: np.ndarray,
) -> Iterator[tuple[int, Alignment]]:
    """Yield alignments the caller has not yet fully marked ``removed``, lowest source id first."""
    words = hashes.tolist()
    for source, seeds, excerpt in sorted(tuple(match.values()) for match in sources):
        seeds = np.frombuffer(seeds, np.int32).reshape(-1, 2).tolist()
        excerpt = np.frombuffer(excerpt, np.uint32).tolist()
        for chain in build_chains(merge_seeds(seeds, repetition.seed_words)):
            search_range = slice(
                max(chain[0].at - repetition.reach, 0), chain[-1].end + repetition.reach
            )
            if removed[search_range].all():
                continue
            for alignment in align_chain(
                chain, words, excerpt, repetition.min_identity, repetition.reach
            ):
                span = removed[alignment.start : alignment.end]
                if len(span) >= repetition.min_words and not span.all():
                    yield source, alignment


def _drop_removed_words(
    text: pa.Buffer, word_starts: np.ndarray, removed: np.ndarray
) -> str:
    data = np.frombuffer(text, np.uint8)
    keep = np.repeat(
        np.append(True, ~removed), np.diff(word_starts, prepend=0, append=len(data))
    )
    cleaned = data[keep].tobytes().decode()
    return cleaned.rstrip(WHITE_SPACE) if removed[-1] else cleaned
