"""Detect near duplicates: families whose keys differ by a single mistyped field.

Two families are near duplicates if they match on three of patient ID, birth date, start date and
end date, and the fourth is within tolerance: any birth date, an episode date at most two days apart,
or an ID differing in exactly one character. Records with placeholder IDs or null dates are excluded.

To avoid pairwise comparison, each family is linked to an *anchor*: a guaranteed near duplicate found
in a window bounded by the number of possible dates or characters. These links are sufficient to
connect the clusters, so pairs are only enumerated when they are the requested output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episift.duplicates.families import HEALTH_DEDUP_RULE
from episift.functions.fields import any_null, is_valid_person_id
from episift.operators.graph import connected_components
from episift.operators.groups import GroupOperations, apply_per_group, with_group_stats
from episift.operators.joins import Lookup
from episift.operators.skew import write_and_detect_hot_keys
from episift.sources.folders import materialize

MAX_DAYS_APART = 2

_KEY = HEALTH_DEDUP_RULE.key
_PATIENT_KEY = ["patient_id"]
_DATE_COLUMNS = "dob, epistart, epiend"
# Mutual near duplicates are self-joined in square tiles of this side length, each with its own join key.
_TILE_SIDE = 256


def near_pairs(records: DataFrame) -> DataFrame:
    """Return all near-duplicate family pairs and the differing field, identifying families by lowest record ID."""
    families = (
        records.where(_is_matchable())
        .groupBy(*_KEY)
        .agg(F.min("record_id").alias("family"))
    )
    links = materialize(
        _find_near_links(write_and_detect_hot_keys(families, _PATIENT_KEY))
    )
    return (
        links.select("family", "anchor", "field")
        .union(_pair_by_shared_anchor(links))
        .selectExpr(
            "least(family, anchor) AS left_record_id",
            "greatest(family, anchor) AS right_record_id",
            "field AS differing_field",
        )
    )


def cluster_near_duplicates(records: DataFrame) -> DataFrame:
    """Assign each record to a cluster: the connected component of its family in the near-duplicate graph."""
    stats = {"family": F.min("record_id"), "family_size": F.count("*")}
    matchable_df = records.where(_is_matchable()).select("record_id", *_KEY)
    members = materialize(with_group_stats(matchable_df, _KEY, stats))
    families = members.where("record_id = family")

    components = connected_components(
        _find_near_links(families).select("family", "anchor")
    )
    linked_df = components.toDF("family", "cluster").join(
        families.select("family", "family_size"), "family"
    )
    linked_df = write_and_detect_hot_keys(linked_df, ["cluster"])
    family_clusters = with_group_stats(
        linked_df, ["cluster"], {"cluster_size": F.sum("family_size")}
    ).drop("family_size")
    clustered_df = (
        Lookup.stored(family_clusters)
        .join(members.drop(*_KEY), ["family"])
        .selectExpr(
            "record_id",
            "coalesce(cluster, family) AS cluster_id",
            "coalesce(cluster_size, family_size) AS cluster_size",
        )
    )
    return clustered_df.union(
        records.where(~_is_matchable()).selectExpr("record_id", "record_id", "1L")
    )


def _is_matchable() -> Column:
    return is_valid_person_id("patient_id") & ~any_null(_KEY)


def _find_near_links(families: DataFrame) -> DataFrame:
    """Return ``family``-``anchor`` links with the differing ``field`` and, for IDs, character position ``place``."""
    keys_df = families.select("family", *_KEY)
    return (
        apply_per_group(keys_df, _PATIENT_KEY, _find_date_links, like=families)
        .unionByName(_find_id_links(keys_df))
        .where("anchor <> family")
    )


def _find_date_links(families: DataFrame, groups: GroupOperations) -> DataFrame:
    """Link to the first family differing only in birth date, and to each with a slightly earlier start or end."""

    def partition_by_key_except(field: str) -> str:
        return "PARTITION BY " + ", ".join(name for name in _KEY if name != field)

    anchors = [("dob", f"min(family) OVER ({partition_by_key_except('dob')})")]
    for date_col in ("epistart", "epiend"):
        date_window = f"OVER ({partition_by_key_except(date_col)} ORDER BY {date_col})"
        # Dates are distinct within the window, so any match is at most MAX_DAYS_APART rows back.
        for offset in range(1, MAX_DAYS_APART + 1):
            within_tolerance = f"datediff({date_col}, lag({date_col}, {offset}) {date_window}) <= {MAX_DAYS_APART}"
            anchors.append(
                (
                    date_col,
                    f"if({within_tolerance}, lag(family, {offset}) {date_window}, NULL)",
                )
            )
    links_sql = ", ".join(
        f"struct({anchor} AS anchor, '{field}' AS field, 0 AS place)"
        for field, anchor in anchors
    )
    partitioned_df = groups.gather(families, ["patient_id"])
    return partitioned_df.selectExpr(
        "family", f"array({links_sql}) AS links"
    ).selectExpr("family", "inline(links)")


def _find_id_links(families: DataFrame) -> DataFrame:
    """Link to the first family with the same dates whose patient ID matches in all but one position.

    Such IDs share one half, which serves as a blocking key. Only families that share a block are
    exploded by character position in the remaining half, so most of the table skips that step.
    """
    id_halves = (
        families.selectExpr(
            "*", "length(patient_id) AS size", "int(length(patient_id) DIV 2) AS middle"
        )
        .selectExpr("*", "stack(2, 1, middle, middle + 1, size) AS (start, stop)")
        .where("start <= stop")
        .selectExpr(
            "*", "overlay(patient_id, '', start, stop - start + 1) AS other_half"
        )
        .selectExpr(
            "family",
            *_KEY,
            "start",
            "stop",
            f"xxhash64({_DATE_COLUMNS}, start, stop, other_half) AS block",
        )
    )
    return (
        with_group_stats(id_halves, ["block"], {"sharers": F.count("*")})
        .where("sharers > 1")
        .selectExpr("family", *_KEY, "explode(sequence(start, stop)) AS place")
        .selectExpr(
            "family",
            f"min(family) OVER (PARTITION BY {_DATE_COLUMNS}, place, overlay(patient_id, '', place, 1)) AS anchor",
            "'patient_id' AS field",
            "place",
        )
    )


def _pair_by_shared_anchor(links: DataFrame) -> DataFrame:
    """Pair mutual near duplicates: families differing from one anchor in birth date or at the same ID position."""
    anchor_key = ["anchor", "field", "place"]
    anchor_window = Window.partitionBy(*anchor_key).orderBy("family")
    members = (
        links.where("field IN ('dob', 'patient_id')")
        .withColumn("position", F.row_number().over(anchor_window))
        .selectExpr(*anchor_key, "family", f"position DIV {_TILE_SIDE} AS tile")
    )
    replicated_df = members.selectExpr(
        *anchor_key, "family AS later", "explode(sequence(0, tile)) AS tile"
    )
    return (
        members.join(replicated_df, [*anchor_key, "tile"])
        .where("family < later")
        .select("later", "family", "field")
    )
