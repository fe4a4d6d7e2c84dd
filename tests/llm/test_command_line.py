"""Tests for the corpus CLI, run on the sample pages."""

import html
import re

from tests.support import data_dir, collect_sorted_rows
from wardstar.llm.__main__ import main
from wardstar.llm.queries import read_table


def test_page_texts_extracts_articles_from_sample_pages(spark, tmp_path):
    main(
        ["page_texts", "--corpus", data_dir("sf0.01"), "--output", f"{tmp_path}/texts"]
    )
    expected = []
    for page_id, page in collect_sorted_rows(
        read_table(spark, data_dir("sf0.01"), "pages"), "page_id", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        expected.append((page_id, " ".join(html.unescape(article).split())))
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/texts"), "page_id", "text")
        == expected
    )
