"""Exact cosine similarity between sparse profiles, using block matrix multiplication."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.sources.folders import materialize_with_metric


def cosine_similarity(profiles: DataFrame, block_side: int = 1024) -> DataFrame:
    """Compute the cosine similarity of every pair of owners that share at least one feature.

    ``profiles`` has three columns: owner name, feature and a positive weight. The result has the
    owners ``a`` and ``b`` (with a < b), their ``shared`` feature count and ``cosine``.

    A self-join on feature would emit a row per owner pair per feature, and send the most common
    feature to a single task. Instead, owners and features are hashed into blocks of about
    ``block_side``. Each task multiplies two blocks as dense matrices and emits one partial
    sum per pair, regardless of how many features the pair shares in those blocks.
    """
    entries, distinct_counts = materialize_with_metric(
        profiles.toDF("owner", "feature", "weight"),
        "array(approx_count_distinct(owner), approx_count_distinct(feature))",
    )
    num_owner_blocks, num_feature_blocks = (
        max(1, math.ceil(count / block_side)) for count in distinct_counts
    )

    def multiply_blocks(
        block_key: tuple[int, int, int], pdf: pd.DataFrame
    ) -> pd.DataFrame:
        row_idx, owners = pd.factorize(pdf["owner"], sort=True)
        col_idx, features = pd.factorize(pdf["feature"])
        weights = np.zeros((len(owners), len(features)))
        weights[row_idx, col_idx] = pdf["weight"]
        left_rows, right_rows = (
            np.unique(row_idx[pdf["own_block"] == block_id])
            for block_id in block_key[:2]
        )
        shared_counts = np.sign(weights[left_rows]) @ np.sign(weights[right_rows]).T
        pair_idx = np.nonzero(
            np.triu(shared_counts, 1) if block_key[0] == block_key[1] else shared_counts
        )
        left_idx = left_rows[pair_idx[0]]
        right_idx = right_rows[pair_idx[1]]
        return pd.DataFrame(
            {
                "a": owners[np.minimum(left_idx, right_idx)],
                "b": owners[np.maximum(left_idx, right_idx)],
                "shared": shared_counts[pair_idx].astype(np.int64),
                "product": (weights[left_rows] @ weights[right_rows].T)[pair_idx],
            }
        )

    dot_products = (
        entries.selectExpr(
            "*",
            f"pmod(hash(owner), {num_owner_blocks}) AS own_block",
            f"pmod(hash(feature), {num_feature_blocks}) AS feature_block",
            f"explode(sequence(0, {num_owner_blocks - 1})) AS partner_block",
        )
        .selectExpr(
            "*",
            "least(own_block, partner_block) AS low",
            "greatest(own_block, partner_block) AS high",
        )
        .groupBy("low", "high", "feature_block")
        .applyInPandas(
            multiply_blocks, "a string, b string, shared bigint, product double"
        )
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"), F.sum("product").alias("product"))
    )
    squared_norms = entries.groupBy("owner").agg(
        F.expr("sum(pow(weight, 2)) AS squares")
    )
    return (
        dot_products.join(squared_norms.toDF("a", "squares_a"), "a")
        .join(squared_norms.toDF("b", "squares_b"), "b")
        .selectExpr(
            "a",
            "b",
            "shared",
            "least(product / sqrt(squares_a * squares_b), 1) AS cosine",
        )
    )
