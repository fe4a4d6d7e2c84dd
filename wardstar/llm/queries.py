"""Corpus queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``. Tokenizer files are
loaded from the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.embeddings import find_near_duplicate_vectors
from wardstar.llm.html_text import (
    load_example_pages,
    extract_main_text,
    train_block_classifier,
)
from wardstar.llm.minhash import MinHashConfig, near_duplicates
from wardstar.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from wardstar.llm.passages import cut_repeated_passages
from wardstar.llm.sentence_pieces import encode_pieces
from wardstar.llm.token_files import read_token_files, write_token_files
from wardstar.llm.toxicity import (
    ToxicityModel,
    join_labels,
    score_toxicity,
    train_toxicity,
)
from wardstar.llm.word_cache import tokenizer_file_path
from wardstar.sources.scratch import new_scratch_path

MIX_CONFIG = MixConfig(budget=1.5, max_repeats=2)
WEIGHT_CYCLE = (3, 1, 2)
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document's id hashes into the 20% holdout set excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity model on all labelled documents outside the holdout set."""
    labels_df = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return train_toxicity(join_labels(_read_texts(spark, corpus_dir), labels_df))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs_df = read_table(spark, corpus_dir, "documents")
    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, WEIGHT_CYCLE), MIX_CONFIG
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates(
        _read_texts(spark, corpus_dir), MinHashConfig(threshold=0.85)
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return cut_repeated_passages(_read_texts(spark, corpus_dir))


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.95
    )


def token_stream(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the documents to token files, read them back, and summarize each document."""
    path = new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_file_path(BYTE_PAIR_TOKENIZER)
    write_token_files(_read_texts(spark, corpus_dir), path, tokenizer, end_id=0)
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(
        pages_df, train_block_classifier(load_example_pages(spark))
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored_df = score_toxicity(
        _read_texts(spark, corpus_dir), toxicity_model(spark, corpus_dir)
    )
    score_cols = "score", "predicted", "toxic_log_likelihood", "ordinary_log_likelihood"
    return scored_df.select("doc_id", is_held_out().alias("held_out"), *score_cols)


def sentence_piece_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and flag whether the round trip is lossless."""
    return encode_pieces(
        _read_texts(spark, corpus_dir), tokenizer_file_path(PIECE_MODEL)
    )


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")
