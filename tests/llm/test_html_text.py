"""Tests for main text extraction on handwritten cases and synthetic layouts unseen in training."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import random_text
from wardstar.llm.decision_tree import classify, fit_tree
from wardstar.llm.html_text import (
    load_example_pages,
    extract_main_text,
    train_block_classifier,
)

LAYOUTS = {
    "semantic": """<header>{short}</header><nav>{menu}</nav><div class="ad">{short}</div>
        <article><header><h1>{title}</h1></header>{body}<footer>{short}</footer></article>
        <aside><p>{long}</aside><section class="comments"><article><p>{long}</article></section>
        <form><label>{short}</label><input></form><footer>{long}</footer>""",
    "named": """<body class="with-sidebar"><div id="cookieBar">{long}</div>
        <div class="main-menu">{menu}</div><div id="content"><h1>{title}</h1>{body}
        <div class="sponsored">{short}</div></div><div class="side-bar"><p>{long}</div>
        <div class="comment-list"><p>{long}<p>{long}</div><div class="site-footer">{short}</div>""",
    "bare": """<div>{short}</div><div>{menu}</div><div><h1>{title}</h1>{body}</div>
        <div>{menu}</div><div>{short} <a href="/">legal</a></div>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{menu}</table><p>{short}""",
}


@pytest.fixture(scope="module")
def texts_of(spark):
    classifier = train_block_classifier(load_example_pages(spark))

    def extract_texts(html_pages):
        rows = [(page_id, html, "own") for page_id, html in enumerate(html_pages)]
        pages_df = spark.createDataFrame(rows, "page_id int, html string, text string")
        result_rows = sorted(extract_main_text(pages_df, classifier).collect())
        assert all(row.n_chars == len(row.text) for row in result_rows)
        return [row.text for row in result_rows]

    return extract_texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts_with_little_boilerplate(
    texts_of, draw, layout
):
    html_pages, articles = [], []
    for _ in range(100):
        title = random_text(draw, draw.randint(2, 10))
        paragraphs = [
            random_text(draw, size) for size in (60, *draw.choices([1, 6, 25, 90], k=4))
        ]
        parts = {
            "body": "".join(f"<p>{text}</p>" for text in paragraphs),
            "menu": "".join(
                f"<li><a href='/'>{random_text(draw, 2)}</a>" for _ in range(5)
            ),
            "short": random_text(draw, draw.randint(2, 9)),
            "long": random_text(draw, draw.randint(20, 70)),
        }
        html_pages.append(LAYOUTS[layout].format(title=title, **parts))
        articles.append(" ".join([title, *paragraphs]))
    texts = texts_of(html_pages)
    if layout in ("semantic", "named"):
        assert texts == articles
    actual_counts = Counter(" ".join(texts).split())
    expected_counts = Counter(" ".join(articles).split())
    assert (actual_counts & expected_counts).total() >= 0.97 * max(
        actual_counts.total(), expected_counts.total()
    )


def test_handles_edge_case_and_malformed_html(texts_of):
    expected = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav>": "",
        "Just text": "Just text",
        "<article>a&amp;b &lt;i&gt; &#233;&#x20BB7; &amp;amp;</article>": "a&b <i> é𠮷 &amp;",
        "<article><p> one\n\t<b>t</b>wo<br>three<p>four</i></div>": "one two three four",
        '<title>no</title><script>"</p>"</script><main>yes<!-- no --><style>no</style>': "yes",
        "<main><p>yes <span hidden>no</span><span class='ad'>no</span> too</main>": "yes too",
        "<form><main><p>wrapped</main></form>": "wrapped",
        "<article>" + "<div>" * 20_000 + "deep": "deep",
        "<article>" + "<p>on and on" * 20_000: " ".join(["on and on"] * 20_000),
        "<article><p>cut <![x[ y ]]>off<a href='": "cut off",
        f"<main>a&#{'9' * 5_000};&#xD800;b": "a\ufffd\ufffdb",
    }
    assert texts_of([*expected] * 2) == [*expected.values()] * 2
    assert texts_of([]) == []


def test_decision_tree_learns_multi_feature_rule():
    features = np.random.default_rng(1).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 6) | ((features[:, 2] < 4) & (features[:, 1] > 1))
    tree = fit_tree(features[:400], labels[:400], depth=4, least_leaf=1)
    assert np.array_equal(classify(tree, features[400:]), labels[400:])
