"""Tests for approximate queries, which must stay within their error bounds of exact results."""

import math

import pytest

from tests.support import data_dir, make_source_tables
from wardstar.reports import queries
from wardstar.reports.estimates import approx_frequent_pairs


@pytest.fixture(params=["awkward", "sample"])
def source_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def test_approx_frequent_pairs_is_empty_for_empty_input(spark):
    assert approx_frequent_pairs(make_source_tables(spark, {})).collect() == []
