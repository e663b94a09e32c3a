"""Match URLs against allow and block rules using a sort-merge range join in native Spark.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix form
a contiguous range in sort order. One sweep-line pass finds the rule hosts that cover a URL, and a
second finds the longest matching path under each of them. Neither table has to be small.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episift.llm.expressions import text_or_empty
from episift.llm.frames import pack_columns, unpack_columns
from episift.operators.joins import Lookup
from episift.operators.slices import RangePartitioner
from episift.sources.folders import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (such as ``net/fr/``, or null) and its ``verdict`` to each page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, then the longer host; for identical rules, block
    overrides allow. Unmatched pages get ``default``. Host matching is ASCII case-insensitive.

    A URL that is null or lacks ``://`` has an empty host and path, and long URLs and rules are not truncated.
    A null rule path is treated as empty, and rules without a host or verdict are ignored. Duplicate pages
    are preserved. Other columns are preserved unless their names collide with an added column, and
    either table may be empty.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pack_columns(
        pages, id=F.col(id_column), host=_lower_ascii(host), path=path
    )
    distinct_urls = materialize(parsed_pages.select("host", "path").distinct())
    rules = materialize(_normalise_rules(rules))

    host_matches = longest_prefix_join(
        distinct_urls.withColumn("key", F.concat(_host_key("host"), "path")),
        _rule_hosts(rules),
    )
    # The host suffix only salts the key, so that a path shared by many hosts does not skew one range partition.
    probes = materialize(
        host_matches.select("host", "path", F.explode("enclosing").alias("rule_host"))
    )
    probes = probes.selectExpr(
        "concat(rule_host, '/', path, '?', host) AS key", "host", "path"
    )
    rule_prefixes = rules.selectExpr(
        "concat(host, '/', path) AS prefix",
        "struct(length(host || path), length(host), host || path AS rule, verdict) AS claim",
    )
    best_matches = (
        longest_prefix_join(probes, rule_prefixes)
        .groupBy("host", "path")
        .agg(F.max("claim").alias("claim"))
    )
    best_matches = Lookup.stored(
        best_matches.select("host", "path", "claim.rule", "claim.verdict")
    )
    with_verdicts = best_matches.join(
        parsed_pages, ["host", "path"], salt_by=["id"]
    ).fillna({"verdict": default})
    return unpack_columns(with_verdicts, "host", "path", "rule", "verdict")


def longest_prefix_join(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Inner join each row of ``keys`` to the row with the longest ``prefix`` that matches its ``key``.

    Prefixes must be distinct. Their intervals then nest, so in sort order the open intervals form a
    stack: its height is the running sum of pushes and pops, and its top is the last push at that
    height. Keys are split into range partitions of similar size, and each interval is replicated to
    every partition it overlaps, so that partitions can be swept independently.
    """
    points = keys.selectExpr(
        "binary(key) AS position", "0 AS step", "struct(*) AS point"
    )
    intervals = prefixes.selectExpr("binary(prefix) AS position", "struct(*) AS pushed")
    partitioner = RangePartitioner(
        points.select("position").union(intervals.select("position")), ["position"]
    )
    # Every UTF-8 byte is below 0xFF, so appending it gives an upper bound for all keys with the prefix.
    intervals = partitioner.label(intervals).selectExpr(
        "pushed",
        "position AS low",
        "_slice AS first_slice",
        "concat(position, X'FF') AS position",
    )
    intervals = partitioner.label(intervals).withColumn(
        "_slice", F.explode(F.sequence("first_slice", "_slice"))
    )
    bounds = intervals.selectExpr(
        "_slice",
        "stack(2, low, 1, pushed, position, -1, NULL) AS (position, step, pushed)",
    )
    events = partitioner.to_tasks(
        partitioner.label(points).unionByName(bounds, allowMissingColumns=True)
    )

    running_window = Window.orderBy("position", F.desc("step")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_height = events.withColumn(
        "height", F.sum("step").over(running_window.partitionBy("_task", "_slice"))
    )
    stack_top = F.last("pushed", ignorenulls=True).over(
        running_window.partitionBy("_task", "_slice", "height")
    )
    return (
        with_height.where("height > 0")
        .withColumn("top", stack_top)
        .where("step = 0")
        .select("point.*", "top.*")
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Normalise the rules, drop invalid ones, and deduplicate to one verdict per host and path."""
    host = _lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    normalised = rules.select(
        host.alias("host"), path.alias("path"), F.col("verdict").cast("string")
    )
    valid_rules = normalised.where(
        "host <> '' AND NOT host RLIKE '[/?#]' AND NOT path RLIKE '[?#]' AND verdict IS NOT NULL"
    )
    return valid_rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))


def _rule_hosts(rules: DataFrame) -> DataFrame:
    """Return each rule host's key as ``prefix``, with the host and its parent domains that have rules as ``enclosing``."""
    hosts = rules.select("host").distinct()
    parent_domains = F.expr(
        "transform(split(host, '[.]'), (label, place) -> substring_index(host, '.', -1 - place))"
    )
    host_parents = hosts.select(
        _host_key("host").alias("prefix"), F.explode(parent_domains).alias("parent")
    )
    parents_with_rules = host_parents.join(hosts.toDF("parent"), "parent", "left_semi")
    return parents_with_rules.groupBy("prefix").agg(
        F.collect_list("parent").alias("enclosing")
    )


def _host_key(host: str) -> Column:
    """Build a reverse-domain key, so that ``www.example.com`` becomes ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
