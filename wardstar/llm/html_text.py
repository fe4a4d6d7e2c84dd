"""Extract the main text of web pages by classifying their text blocks with a decision tree.

The features are the word count and link density of a block and its neighbours (Kohlschütter,
Fankhauser and Nejdl, 2010), plus hints from the markup. Extraction requires no shuffle.
"""

from functools import partial
from importlib.resources import files
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.decision_tree import Split, Tree, classify, fit_tree
from wardstar.llm.html_blocks import (
    FEATURES,
    UNMARKED,
    compute_block_features,
    extract_text_blocks,
)
from wardstar.llm.tasks import make_arrow_udf


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the hand-labelled pages bundled with the library, one for each common layout."""
    paths = sorted(
        (files(__package__) / "labelled_pages").iterdir(), key=lambda path: path.name
    )
    return spark.createDataFrame(
        pa.table({"html": [path.read_text("utf-8") for path in paths]})
    )


def train_block_classifier(labelled_df: DataFrame, max_pages: int = 1_000) -> Tree:
    """Train a block classifier on pages whose ``html`` labels the main text with ``data-main``.

    The root splits on whether the markup assigns the block a zone. The subtree for unmarked blocks
    is trained on all blocks with the zone feature masked, and is shallower as its task is noisier.

    Args:
        max_pages: Maximum number of training pages. Those with the lowest hashes are selected.
    """
    pages = (
        labelled_df.select("html").dropna().orderBy(F.xxhash64("html")).take(max_pages)
    )
    blocks = [extract_text_blocks(page.html) for page in pages]
    features = _build_feature_matrix(blocks)
    zone_idx = FEATURES.index("zone")
    labels = np.array(
        [block.setting.labelled_main for page in blocks for block in page], bool
    )
    is_marked = features[:, zone_idx] != UNMARKED
    marked_tree = fit_tree(
        features[is_marked], labels[is_marked], depth=6, least_leaf=2
    )
    features[:, zone_idx] = UNMARKED
    return Split(
        zone_idx,
        UNMARKED,
        fit_tree(features, labels, depth=5, least_leaf=3),
        marked_tree,
    )


def extract_main_text(pages: DataFrame, classifier: Tree) -> DataFrame:
    """Replace ``html`` with its main ``text`` and the length of that text, ``n_chars``.

    Blocks are joined in page order with a single space. Malformed markup is tolerated. A page that
    is null or has no main text produces an empty string.
    """
    main_text_udf = make_arrow_udf(partial(_extract_main_texts, classifier), "string")
    extracted_df = pages.withColumn("text", main_text_udf("html")).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def _build_feature_matrix(pages: list[list]) -> np.ndarray:
    rows = [row for blocks in pages for row in compute_block_features(blocks)]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _extract_main_texts(classifier: Tree, htmls: pa.Array) -> list[str]:
    pages = [extract_text_blocks(html or "") for html in htmls.to_pylist()]
    is_main = iter(classify(classifier, _build_feature_matrix(pages)).tolist())
    main_blocks = (
        compress(blocks, list(islice(is_main, len(blocks)))) for blocks in pages
    )
    return [" ".join(block.text for block in blocks) for blocks in main_blocks]
