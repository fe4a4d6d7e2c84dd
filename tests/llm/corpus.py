"""Synthetic text generators and pure-Python reference implementations for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ren sto vu an é thi or pel qua".split()

# Covers null and empty text, unusual whitespace, Unicode, special tokens and repeated characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "  two  spaces\r\nand\ta\x0bline\x0c ",
    "no\xa0break\u2003here \u3000 or\x85there",
    "İstanbul ẞ 𠮷田 日本語のテキスト 🙂 e\u0301 \x00 \uffff",
    "it's 1,234.50 , isn't it ... <|endoftext|>  <|endoftext|>a <s>",
    " " * 70 + "=" * 70 + "a" * 70,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Sample words from a vocabulary large enough that word sequences do not repeat by chance."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.getrandbits(40)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], **constant_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus optional constant string columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    columns |= {
        name: pa.array([value] * len(rows), pa.string())
        for name, value in constant_columns.items()
    }
    return spark.createDataFrame(pa.table(columns))


def split(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
