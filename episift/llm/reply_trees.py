"""Select the best conversation paths from reply trees.

Pointer jumping: each self-join doubles the known part of every message's path to its root and accumulates
scores, so a tree of depth d takes log d iterations. Only the selected paths are then expanded, by replaying
the jumps in reverse. No iteration carries text or id lists: text is shuffled only at the end, to build the paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episift.llm.expressions import text_or_empty
from episift.operators.groups import GroupOperations, apply_per_group
from episift.operators.joins import salted_join
from episift.operators.windows import top_n_per_group
from episift.sources.folders import materialize, materialize_with_metric

_TREE_KEY = ["conv_id"]
_MESSAGE_KEY = ["conv_id", "message_id"]
_PATH_COLUMNS = ["conv_id", "branch", "leaf_id", "score"]
_NULL_TURN_SENTINEL = 2**63 - 1


def build_paths_from_turns(turns: DataFrame) -> DataFrame:
    """Build paths like :func:`find_best_paths` for linear conversations, where each turn replies to the previous one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Null turn numbers sort last. Rows with the
    same turn number are all kept, ordered by role and text.
    """
    message_id = F.expr(f"coalesce(bigint(turn), {_NULL_TURN_SENTINEL}L) AS message_id")
    contents = turns.select(
        "conv_id", message_id, F.struct(*_role_and_text_columns()).alias("content")
    ).dropna(subset=_TREE_KEY)

    def add_previous_turn(ids: DataFrame, ops: GroupOperations) -> DataFrame:
        return ops.with_previous(
            ops.gather(ids, _TREE_KEY).distinct(),
            _TREE_KEY,
            ["message_id"],
            ["message_id"],
        )

    edges = apply_per_group(
        contents.select(*_MESSAGE_KEY), _TREE_KEY, add_previous_turn
    )
    steps = _select_best_path_steps(
        edges.selectExpr(
            *_MESSAGE_KEY, "previous_message_id AS parent_id", "0D AS score"
        ),
        branches=1,
    )
    return _collect_turns(steps, contents, F.sort_array(F.collect_list("content")))


def find_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the top ``branches`` root-to-leaf paths of each reply tree.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The
    result has ``conv_id``, ``branch`` (1-based), ``leaf_id``, ``score`` and ``turns``. A path's score is
    the mean of its message scores; ties go to the longer path and then to the smaller leaf id.
    ``turns`` holds the ``role`` and full ``text`` of each message, starting at the root. A tree can be
    any size, but each path becomes one row and must fit in a task's memory.

    A null role or text is treated as empty, and a null or NaN score as 0. A message whose parent is null
    or missing is a root. Messages missing either id, or whose ancestors form a cycle, are excluded. Rows
    are deduplicated on ``conv_id`` and ``message_id``, keeping the highest score. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    content = F.struct(
        F.expr("coalesce(nanvl(double(score), 0D), 0D) AS score"),
        F.col("parent_id")
        .cast(messages.select("message_id").schema[0].dataType)
        .alias("parent_id"),
        *_role_and_text_columns(),
    )
    contents = messages.select(*_MESSAGE_KEY, content.alias("content")).dropna(
        subset=_MESSAGE_KEY
    )
    edges = contents.groupBy(*_MESSAGE_KEY).agg(
        F.max(F.struct("content.score", "content.parent_id")).alias("best")
    )
    steps = _select_best_path_steps(edges.select(*_MESSAGE_KEY, "best.*"), branches)
    return _collect_turns(
        steps, contents, F.array(F.max("content").dropFields("score", "parent_id"))
    )


def _role_and_text_columns() -> list[Column]:
    return [text_or_empty(name).alias(name) for name in ("role", "text")]


def _select_best_path_steps(edges: DataFrame, branches: int) -> DataFrame:
    """Return one row per message on each selected path, with that message's ``depth``."""
    edges = materialize(edges)
    resolved, jumps = _compute_depths_and_ancestors(edges)
    leaves = resolved.join(
        edges.select("conv_id", "parent_id").distinct().toDF(*_MESSAGE_KEY),
        _MESSAGE_KEY,
        "left_anti",
    )
    leaves = leaves.withColumn("score", F.expr("total / depth"))
    order_by = [F.desc("score"), F.desc("depth"), F.asc("message_id")]
    steps = top_n_per_group(leaves, _TREE_KEY, order_by, branches, "branch").withColumn(
        "leaf_id", F.col("message_id")
    )
    steps = steps.select(*_PATH_COLUMNS, "message_id", "depth")
    for level, jump in reversed(list(enumerate(jumps))):
        endpoints_sql = f"stack(2, message_id, depth, above, depth - {2**level}) AS (message_id, depth)"
        steps = (
            steps.join(jump, _MESSAGE_KEY, "left")
            .selectExpr(*_PATH_COLUMNS, endpoints_sql)
            .where("depth > 0")
        )
    return materialize(steps)


def _collect_turns(
    steps: DataFrame, contents: DataFrame, turns_agg: Column
) -> DataFrame:
    """Return one row per path, with its ``turns`` ordered by depth.

    ``turns_agg`` aggregates the ``content`` of a message's rows into turns. Steps and texts are combined by a
    union, so a typical tree is shuffled only once. A skewed tree (hot key) is partitioned by message first.
    """
    steps = steps.select(
        *_MESSAGE_KEY, F.struct("branch", "leaf_id", "score", "depth").alias("step")
    )
    ordered_turns = F.flatten(
        F.sort_array(F.collect_list(F.struct("depth", "said")))["said"]
    )

    def assemble_paths(df: DataFrame, ops: GroupOperations) -> DataFrame:
        by_message = ops.gather(df, _TREE_KEY).groupBy(*_MESSAGE_KEY)
        messages = by_message.agg(
            turns_agg.alias("said"), F.collect_list("step").alias("steps")
        )
        return (
            messages.select("conv_id", "said", F.inline("steps"))
            .groupBy(*_PATH_COLUMNS)
            .agg(ordered_turns.alias("turns"))
        )

    return apply_per_group(
        contents.unionByName(steps, allowMissingColumns=True), _TREE_KEY, assemble_paths
    )


def _compute_depths_and_ancestors(
    messages: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and score ``total`` of each message that reaches a root, and the jump tables.

    The jump tables hold each message's ancestor (``above``) at distances 1, 2, 4 and so on.
    """
    current = messages.selectExpr(
        *_MESSAGE_KEY, "parent_id AS above", "1L AS depth", "score AS total"
    )
    resolved = current.where("above IS NULL")
    jumps = []
    num_pending = current.where("above IS NOT NULL").count()
    prev_num_pending = None
    # If no message reaches a root in an iteration, only cycles remain.
    while num_pending not in (0, prev_num_pending):
        pending = current.where("above IS NOT NULL")
        prev_num_pending = num_pending
        jumps.append(pending.select(*_MESSAGE_KEY, "above"))
        ancestors = resolved.union(pending).toDF(
            "conv_id", "above", "beyond", "more_depth", "more_total"
        )
        doubled = salted_join(
            pending, ancestors, ["conv_id", "above"], "left"
        ).selectExpr(
            *_MESSAGE_KEY,
            "beyond AS above",
            "depth + coalesce(more_depth, 0) AS depth",
            "total + coalesce(more_total, 0) AS total",
        )
        current, num_pending = materialize_with_metric(doubled, "count(above)")
        resolved = resolved.union(current.where("above IS NULL"))
    return resolved.drop("above"), jumps
