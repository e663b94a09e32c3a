"""Code co-occurrence and association analysis. A code counts once per record, even if it appears in several fields."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.codes.counts import explode_distinct_codes, explode_code_pairs
from episift.codes.fields import CodeFields
from episift.functions.codes import distinct_codes
from episift.operators.communities import find_communities
from episift.operators.graph import connected_components
from episift.operators.groups import with_group_stats
from episift.operators.itemsets import find_frequent_itemsets
from episift.operators.skew import repartition_if_small, write_and_detect_hot_keys
from episift.operators.windows import top_n_per_group
from episift.sources.folders import materialize


def count_records_per_code(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the records containing each ``code``, as ``holders``."""
    return (
        explode_distinct_codes(records, fields)
        .groupBy("code")
        .agg(F.count("*").alias("holders"))
    )


def count_code_pairs(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the records containing each pair with ``code < other_code``, as ``together``."""
    return (
        explode_code_pairs(repartition_if_small(records), fields)
        .groupBy("code", "other_code")
        .agg(F.count("*").alias("together"))
    )


def get_top_cooccurring_codes(
    records: DataFrame, fields: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return each code's ``top_n`` co-occurring codes, with the share of its records that contain each one."""
    directed_pairs = count_code_pairs(records, fields).selectExpr(
        "inline(array(struct(code, other_code), struct(other_code AS code, code AS other_code)))",
        "together AS episodes",
    )
    top_pairs = top_n_per_group(
        directed_pairs,
        ["code"],
        [F.desc("episodes"), F.asc("other_code")],
        top_n,
        "companion_rank",
    )
    return top_pairs.join(count_records_per_code(records, fields), "code").selectExpr(
        "code",
        "companion_rank",
        "other_code",
        "episodes",
        "episodes / holders AS share",
    )


def compute_diagnosis_operation_lift(
    records: DataFrame, fields: CodeFields, min_episodes: int = 3
) -> DataFrame:
    """Compute the episode count, confidence and lift of each diagnosis-to-operation association rule."""
    pairs = (
        records.select(
            distinct_codes(fields.diagnoses).alias("diagnoses"),
            distinct_codes(fields.operations).alias("operations"),
        )
        .withColumn("oper_code", F.explode_outer("operations"))
        .withColumn("diag_code", F.explode_outer("diagnoses"))
        .where("diag_code IS NOT NULL AND oper_code IS NOT NULL")
        .groupBy("diag_code", "oper_code")
        .agg(F.count("*").alias("episodes"))
        .where(f"episodes >= {min_episodes}")
    )
    return (
        pairs.join(
            count_records_per_code(records, fields.diagnoses).toDF(
                "diag_code", "diagnosed"
            ),
            "diag_code",
        )
        .join(
            count_records_per_code(records, fields.operations).toDF(
                "oper_code", "operated"
            ),
            "oper_code",
        )
        .withColumn("confidence", F.expr("episodes / diagnosed"))
        .withColumn("lift", F.expr(f"confidence * {records.count()} / operated"))
        .select("diag_code", "oper_code", "episodes", "confidence", "lift")
    )


def find_frequent_code_sets(
    records: DataFrame,
    fields: Sequence[str],
    min_support: Fraction,
    min_episodes: int = 1,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` codes that meet both ``min_support`` and ``min_episodes``."""
    threshold = max(min_episodes, math.ceil(min_support * records.count()))
    baskets = records.select(distinct_codes(fields))
    code_cols = (f"code_{i}" for i in range(1, max_size + 1))
    return find_frequent_itemsets(baskets, threshold, max_size).toDF(
        *code_cols, "set_size", "episodes"
    )


def find_network_components(
    records: DataFrame,
    fields: Sequence[str],
    min_records: int = 3,
    min_jaccard: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Return each code's degree and connected component in the co-occurrence graph.

    An edge requires at least ``min_records`` shared records and a Jaccard similarity of at least ``min_jaccard``.
    """
    code_counts = materialize(count_records_per_code(records, fields))
    edges = materialize(
        count_code_pairs(records, fields)
        .where(f"together >= {min_records}")
        .join(code_counts, "code")
        .join(code_counts.toDF("other_code", "other_holders"), "other_code")
        .withColumn("either", F.expr("holders + other_holders - together"))
        .where(
            f"together * {min_jaccard.denominator} >= either * {min_jaccard.numerator}"
        )
        .select("code", "other_code")
    )
    degrees = (
        edges.selectExpr("explode(array(code, other_code)) AS code")
        .groupBy("code")
        .count()
    )
    components = write_and_detect_hot_keys(
        connected_components(edges).toDF("code", "component"), ["component"]
    )
    components_with_size = with_group_stats(
        components, ["component"], {"size": F.count("*")}
    )
    return code_counts.join(
        components_with_size.join(degrees, "code"), "code", "left"
    ).selectExpr(
        "code",
        "coalesce(count, 0) AS links",
        "coalesce(component, code) AS component",
        "coalesce(size, 1) AS component_size",
    )


def detect_network_communities(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Assign each code to a community in the co-occurrence graph, with edges weighted by shared record count.

    Each community is labelled with its most frequent code. Isolated codes form singleton communities.
    """
    edges = count_code_pairs(records, fields).selectExpr(
        "xxhash64(code)", "xxhash64(other_code)", "together"
    )
    nodes = count_records_per_code(records, fields).withColumn(
        "node", F.xxhash64("code")
    )
    assignments = nodes.join(find_communities(edges), "node", "left").selectExpr(
        "code", "holders AS episodes", "coalesce(community, node) AS label"
    )
    stats = {
        "most_used": F.expr("min(struct(-episodes, code))"),
        "community_size": F.count("*"),
    }
    return with_group_stats(
        write_and_detect_hot_keys(assignments, ["label"]), ["label"], stats
    ).selectExpr("code", "most_used.code AS community", "community_size", "episodes")
