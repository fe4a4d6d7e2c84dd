"""CLI that runs a corpus query and writes its result. See ``python -m wardstar.llm --help``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardstar.llm import queries
from wardstar.session import build_session
from wardstar.sources.scratch import scratch_scope

QUERIES = (
    queries.toxicity_scores,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.near_duplicate_embeddings,
    queries.page_texts,
    queries.source_mix,
    queries.sentence_piece_ids,
    queries.token_stream,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and write its result as Parquet."""
    parser = ArgumentParser(
        prog="wardstar.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--corpus", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the Parquet result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        options.query(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
