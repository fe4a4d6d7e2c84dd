"""Mine frequent itemsets of any size, extending them by one item per iteration.

MLlib's FP-growth is not used because it serializes its trees recursively, so a single basket with
a few hundred frequent items causes a stack overflow on the executor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.rows import union_all
from wardstar.sources.scratch import IterationState, materialize


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted ``items`` and ``count`` of each itemset in at least ``min_count`` baskets.

    As in Apriori, a candidate is only counted in baskets that contain two frequent itemsets
    differing in their last item. The cost therefore scales with the output size rather than with
    the number of subsets of a basket.

    Args:
        baskets: One row per ``basket``, with its distinct ``items`` as an array.
    """
    results = []
    state = IterationState(baskets.sparkSession)
    empty_prefix = F.slice("items", 1, 0).alias("prefix")
    candidates = baskets.select(
        "basket", empty_prefix, F.explode("items").alias("item")
    )
    while True:
        counts = (
            candidates.groupBy("prefix", "item")
            .count()
            .filter(F.col("count") >= min_count)
        )
        frequent = materialize(counts)
        results.append(frequent)
        if frequent.isEmpty():
            break
        candidates = _extend_itemsets(
            candidates.join(frequent, ["prefix", "item"], "left_semi"), state
        )
    return union_all(results).select(
        F.array_append("prefix", F.col("item")).alias("items"), "count"
    )


def _extend_itemsets(occurrences: DataFrame, state: IterationState) -> DataFrame:
    items_by_prefix = (
        occurrences.groupBy("basket", "prefix")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
    )
    remaining_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        state.materialize(items_by_prefix)
        .select("*", F.posexplode("items").alias("position", "last"))
        .select(
            "basket",
            F.array_append("prefix", F.col("last")).alias("prefix"),
            F.explode(remaining_items).alias("item"),
        )
    )
