"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every
stage except the last preserves its input columns. Empty input produces empty output. Documents with
null or empty text pass through the first three stages and contribute nothing to the mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import queries
from wardstar.llm.frames import restore_input_columns, nest_input_columns
from wardstar.llm.minhash import drop_near_duplicates
from wardstar.llm.mixing import assign_cyclic_weights, mix_documents
from wardstar.llm.passages import cut_repeated_passages
from wardstar.llm.sentence_pieces import encode_pieces
from wardstar.llm.toxicity import drop_toxic
from wardstar.llm.word_cache import tokenizer_file_path
from wardstar.sources.scratch import materialize, new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left empty as a result."""
    trimmed_df = cut_repeated_passages(
        nest_input_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    return _with_char_count(
        restore_input_columns(
            trimmed_df.filter("removed_words = 0 OR text != ''"), "text"
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample to meet per-source targets. Repeated documents keep their id."""
    weights = assign_cyclic_weights(docs, queries.WEIGHT_CYCLE)
    return _with_char_count(mix_documents(docs, weights, queries.MIX_CONFIG))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece token ids."""
    return encode_pieces(docs, tokenizer_file_path(queries.PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "stages")
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), folder=output_dir)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
