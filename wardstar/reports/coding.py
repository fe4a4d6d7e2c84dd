"""Co-occurrence reports for diagnosis and procedure codes.

Each encounter's links are deduplicated by code before diagnoses are joined to procedures. This
bounds the state and output per encounter by the size of the code tables, regardless of its link
count. Pair generation for hot encounters is distributed across multiple tasks.
"""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.logic import all_not_null, null_safe_isin
from wardstar.operators.itemsets import frequent_itemsets
from wardstar.operators.ranges import estimate_task_count
from wardstar.operators.rows import union_all
from wardstar.operators.skew import hot_keys, salted_join, repartition_hot_keys
from wardstar.schemas.table import Tables
from wardstar.sources.scratch import materialize

_DIAGNOSIS_LABEL_COLUMNS = ["icd10_code", "icd10_description"]
_PROCEDURE_LABEL_COLUMNS = ["cpt_code", "cpt_description"]


def get_encounter_codes(source: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the ``icd10_code`` and ``cpt_code`` links that have a non-null ``encounter_id``."""
    diagnoses = source["encounter_diagnoses"].join(
        source["diagnosis_codes"], "diagnosis_id"
    )
    procedures = source["encounter_procedures"].join(
        source["procedure_codes"], "procedure_id"
    )
    return (
        diagnoses.filter(all_not_null("encounter_id")).select(
            "encounter_id", "icd10_code"
        ),
        procedures.filter(all_not_null("encounter_id")).select(
            "encounter_id", "cpt_code"
        ),
    )


def diagnosis_procedure_pairs(
    diagnoses: DataFrame,
    procedures: DataFrame,
    hot_encounters: Collection,
    with_any: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per encounter, distinct diagnosis and distinct procedure.

    Each input has two columns: the encounter key and a code. Null codes are ignored.

    Args:
        hot_encounters: Skewed encounter keys whose pairs are generated across multiple tasks.
        with_any: Whether to add a null wildcard, representing any code, to each side.
        tasks: Number of partitions for aggregating and pairing codes. By default Spark decides.
    """
    (join_key, diagnosis_col), (_, procedure_col) = (
        diagnoses.columns,
        procedures.columns,
    )

    def collect_codes(links: DataFrame, code_col: str) -> DataFrame:
        codes = F.collect_set(code_col)
        if with_any:
            codes = F.array_append(codes, F.lit(None))
        if tasks:
            if hot_encounters:
                is_hot = null_safe_isin(join_key, hot_encounters)
                links = links.filter(~is_hot).unionByName(
                    links.filter(is_hot).distinct()
                )
            links = links.repartition(tasks, join_key)
        return (
            links.filter(all_not_null(code_col))
            .groupBy(join_key)
            .agg(codes.alias(code_col))
        )

    joined = collect_codes(diagnoses, diagnosis_col).join(
        collect_codes(procedures, procedure_col), join_key
    )
    by_diagnosis = joined.withColumn(diagnosis_col, F.explode(diagnosis_col))
    repartitioned = repartition_hot_keys(
        by_diagnosis, join_key, hot_encounters, by=diagnosis_col
    )
    return repartitioned.withColumn(procedure_col, F.explode(procedure_col))


def source_code_pairs(source: Tables, with_any: bool = False) -> DataFrame:
    """Return the distinct (``icd10_code``, ``cpt_code``) pairs for each encounter."""
    tasks = _estimate_pair_tasks(
        source["encounter_diagnoses"], source["encounter_procedures"]
    )
    return diagnosis_procedure_pairs(
        *get_encounter_codes(source), find_hot_encounters(source), with_any, tasks
    )


def find_hot_encounters(source: Tables) -> list:
    """Find skewed encounters, which have enough diagnosis links to potentially cover most codes."""
    links = source["encounter_diagnoses"].filter(all_not_null("encounter_id"))
    return hot_keys(links, "encounter_id")


def oltp_top_pairs(source: Tables) -> DataFrame:
    """Rank all code pairs by their number of link pairs, so duplicate links multiply the count."""
    diagnoses, procedures = (
        links.groupBy(*links.columns).agg(F.count("*").alias(name))
        for links, name in zip(
            get_encounter_codes(source), ("diagnosed", "performed"), strict=True
        )
    )
    return (
        salted_join(
            diagnoses,
            procedures,
            "encounter_id",
            find_hot_encounters(source),
            by="icd10_code",
        )
        .groupBy("icd10_code", "cpt_code")
        .agg(F.sum(F.col("diagnosed") * F.col("performed")).alias("encounter_count"))
        .orderBy(F.desc("encounter_count"), "icd10_code", "cpt_code")
    )


def star_top_pairs(warehouse: Tables, k: int = 20) -> DataFrame:
    """Return the top ``k`` code pairs by encounter count, counting duplicate links once.

    Dimension rows with the same code and description are grouped under their minimum surrogate
    key, so the long descriptions only need to be joined after aggregation.
    """
    link_dfs, label_dfs = [], []
    for bridge, dimension, key, label_cols in (
        (
            "bridge_encounter_diagnoses",
            "dim_diagnosis",
            "diagnosis_key",
            _DIAGNOSIS_LABEL_COLUMNS,
        ),
        (
            "bridge_encounter_procedures",
            "dim_procedure",
            "procedure_key",
            _PROCEDURE_LABEL_COLUMNS,
        ),
    ):
        min_key = F.min(key).over(Window.partitionBy(*label_cols))
        key_mapping = warehouse[dimension].select(key, min_key.alias("lowest"))
        links = warehouse[bridge].join(key_mapping, key)
        link_dfs.append(links.select("encounter_key", F.col("lowest").alias(key)))
        label_dfs.append(warehouse[dimension].select(key, *label_cols))
    hot_encounters = hot_keys(warehouse["bridge_encounter_diagnoses"], "encounter_key")
    bridges = (
        warehouse["bridge_encounter_diagnoses"],
        warehouse["bridge_encounter_procedures"],
    )
    return (
        diagnosis_procedure_pairs(
            *link_dfs, hot_encounters, tasks=_estimate_pair_tasks(*bridges)
        )
        .groupBy("diagnosis_key", "procedure_key")
        .agg(F.count("*").alias("encounter_count"))
        .join(label_dfs[0], "diagnosis_key")
        .join(label_dfs[1], "procedure_key")
        .select(*_DIAGNOSIS_LABEL_COLUMNS, *_PROCEDURE_LABEL_COLUMNS, "encounter_count")
        .orderBy(
            F.desc("encounter_count"),
            *_DIAGNOSIS_LABEL_COLUMNS,
            *_PROCEDURE_LABEL_COLUMNS
        )
        .limit(k)
    )


def top_procedures_per_diagnosis(source: Tables, k: int = 3) -> DataFrame:
    """Return the top ``k`` procedures for each diagnosis code, with confidence and lift.

    Using null as a wildcard code lets a single aggregation compute the pair counts, the per-code
    counts and the total encounter count.
    """
    counts = (
        source_code_pairs(source, with_any=True)
        .groupBy("icd10_code", "cpt_code")
        .agg(F.count("*").alias("encounter_count"))
    )
    count = F.col("encounter_count")
    diagnosis_window = Window.partitionBy("icd10_code")
    procedure_window = Window.partitionBy("cpt_code")
    diagnosis_total = F.max(F.when(F.isnull("cpt_code"), count)).over(diagnosis_window)
    procedure_support = F.max(F.when(F.isnull("icd10_code"), F.col("confidence"))).over(
        procedure_window
    )
    rank_window = diagnosis_window.orderBy(count.desc(), "cpt_code")
    return (
        counts.withColumn("confidence", count / diagnosis_total)
        .withColumn("lift", F.col("confidence") / procedure_support)
        .filter(all_not_null("icd10_code", "cpt_code"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= k)
        .select("icd10_code", "rank_no", "cpt_code", count, "confidence", "lift")
    )


def frequent_code_sets(
    source: Tables, min_count: int = 5, inverse_support: int = 1000
) -> DataFrame:
    """Find all frequent itemsets of two or more codes, treating each encounter as a basket.

    An itemset must occur in at least ``min_count`` encounters and have a support of at least
    ``1 / inverse_support``.
    """
    items = union_all(
        links.select(
            "encounter_id", F.concat(F.lit(prefix), links.columns[1]).alias("item")
        )
        for links, prefix in zip(get_encounter_codes(source), ("D:", "P:"), strict=True)
    ).filter(all_not_null("item"))
    baskets = materialize(
        items.groupBy("encounter_id").agg(F.collect_set("item")).toDF("basket", "items")
    )
    itemsets = frequent_itemsets(
        baskets, max(min_count, math.ceil(baskets.count() / inverse_support))
    )
    return itemsets.filter(F.size("items") >= 2).select(
        F.array_join("items", "|").alias("code_set"),
        F.size("items").alias("set_size"),
        F.col("count").alias("encounter_count"),
    )


def _estimate_pair_tasks(diagnoses: DataFrame, procedures: DataFrame) -> int:
    links = diagnoses.select(F.lit(1)).union(procedures.select(F.lit(1)))
    return estimate_task_count(links.sparkSession, links.count())
