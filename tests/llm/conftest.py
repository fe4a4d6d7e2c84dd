"""Fixtures for the corpus tests."""

import random

import pytest

from wardstar.llm import links


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture
def small_tiles(monkeypatch):
    """Lower the block size so that buckets of a few dozen rows are split into tiles."""
    monkeypatch.setattr(links, "BLOCK_ROWS", 8)
