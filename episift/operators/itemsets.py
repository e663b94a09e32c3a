"""Exact frequent itemset mining with a maximum itemset size, using level-wise Apriori (Agrawal and Srikant, 1994).

Spark's FP-growth has no limit on itemset size, so a few duplicates of one record with 44 codes would
make it enumerate 2**44 itemsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.operators.joins import Lookup
from episift.operators.skew import repartition_if_small
from episift.sources.folders import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` items that occur in at least ``min_count`` baskets.

    ``baskets`` has one column: a sorted array of distinct items. The result has the item columns (``item_1``
    onwards, sorted and null-padded), ``set_size`` and ``count``. An itemset is extended with a later item
    from the same basket only if both the itemset and the item are frequent. Identical baskets are
    processed only once, because a large basket can contain a hundred thousand itemsets.
    """
    candidates = materialize(
        baskets.toDF("rest").groupBy("rest").agg(F.count("*").alias("copies"))
    )
    candidates = repartition_if_small(candidates)
    levels: list[Lookup] = []
    for size in range(1, max_size + 1):
        item_cols = [f"item_{i}" for i in range(1, size + 1)]
        candidates = candidates.selectExpr(
            "*", f"posexplode_outer(rest) AS (place, {item_cols[-1]})"
        ).where("place >= 0")
        if levels:
            candidates = (
                levels[0]
                .renamed({"item_1": item_cols[-1]})
                .join(candidates, item_cols[-1:], "left_semi")
            )
        counts = candidates.groupBy(*item_cols).agg(
            F.sum("copies").alias("count"), F.lit(size).alias("set_size")
        )
        counts = counts.where(f"count >= {min_count}")
        if size == max_size:
            break
        levels.append(Lookup.stored(counts))
        candidates = levels[-1].join(candidates, item_cols, "left_semi")
        candidates = candidates.selectExpr(
            *item_cols, "copies", "slice(rest, place + 2, size(rest)) AS rest"
        )

    smaller_itemsets = (level.table for level in levels[1:])
    itemsets = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        smaller_itemsets,
        counts,
    )
    return itemsets.select(*item_cols, "set_size", "count")
