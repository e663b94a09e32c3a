"""Shared helpers for jobs that incrementally merge data deliveries into stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.fields import checksum
from episift.sources.output import OutputFolder, Tables, Transaction


def merge_idempotently(
    delivery: DataFrame,
    output_dir: str,
    delivery_name: str,
    merge_fn: Callable[[Transaction], None],
) -> Tables:
    """Run ``merge_fn`` and commit its changes with the delivery's name and checksum, unless already committed.

    This makes a merge safe to retry without knowing whether the first attempt succeeded. Raises
    ``ValueError`` if the delivery name was already used for different data.
    """
    output = OutputFolder(delivery.sparkSession, output_dir)
    progress_key = f"delivery {delivery_name}"
    delivery_checksum = int(delivery.agg(checksum(delivery.columns)).first()[0])
    progress = output.tables().progress
    if progress.get(progress_key, delivery_checksum) != delivery_checksum:
        raise ValueError(
            f"{output_dir} holds other rows as delivery {delivery_name!r}. Use a new name or folder."
        )
    if progress_key not in progress:
        with output.update() as txn:
            merge_fn(txn)
            txn.progress[progress_key] = delivery_checksum
    return output.tables()


def with_change_metadata(
    changes: DataFrame, txn: Transaction, is_new: str
) -> DataFrame:
    """Add ``last_commit`` and ``last_action``: 'inserted' where the SQL condition ``is_new`` is true, else 'updated'."""
    return changes.withColumns(
        {
            "last_action": F.expr(f"if({is_new}, 'inserted', 'updated')"),
            "last_commit": F.lit(txn.commit_number),
        }
    )


def read_with_merge_action(snapshot: Tables, table_name: str) -> DataFrame:
    """Read a table and add ``merge_action``: whether each row was inserted, updated or unchanged in the latest commit."""
    action = F.expr(
        f"if(last_commit = {snapshot.commit_number}, last_action, 'unchanged')"
    )
    return (
        snapshot.read(table_name)
        .withColumn("merge_action", action)
        .drop("last_action", "last_commit")
    )
