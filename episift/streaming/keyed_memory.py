"""Per-key row history, held in Spark's state store and emitted for the keys in each micro-batch.

This supports per-key window functions on a stream, at a cost that scales with the batch rather than the history.
A list of a key's rows would grow without bound and send all rows of a hot key to one task. Instead, rows
are stored in a frequent-items sketch, which is an exact set until it is full, has a bounded size, and is
partially aggregated before the shuffle. A separate row count shows whether the sketch still holds every row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_NEW_ROW = "_rows IS NULL"
IS_OVERFLOW = "size(_remembered) < _rows"

# The default JSON format truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class KeyedState:
    """Stores up to ``capacity`` distinct ``rows`` for each value of ``keys``. Key comparison is null-safe."""

    rows: DataFrame
    keys: Sequence[str]
    capacity: int

    def updates(self) -> DataFrame:
        """Return an update-mode stream whose batches contain each new row plus one state row per updated key.

        ``IS_NEW_ROW`` selects the new rows. ``IS_OVERFLOW`` selects keys that :meth:`recalled` cannot restore because
        they exceeded the capacity or had duplicate rows; callers that need those keys must persist the new rows.
        """
        return self.states().unionByName(self.rows, allowMissingColumns=True)

    def states(self) -> DataFrame:
        """Like :meth:`updates`, but return only the state rows."""
        row_json = F.to_json(
            F.struct(*self.rows.drop(*self.keys).columns), _LOSSLESS_JSON_OPTIONS
        )
        sketch_items = F.call_function(
            "approx_top_k", row_json, F.lit(self.capacity), F.lit(self.capacity)
        )["item"]
        return self.rows.groupBy(*self.keys).agg(
            F.count("*").alias("_rows"), sketch_items.alias("_remembered")
        )

    def recalled(self, batch_df: DataFrame) -> DataFrame:
        """Return the full row history, including this batch, of each key in ``batch_df`` that has not overflowed."""
        history_df = batch_df.where("size(_remembered) = _rows").select(
            *self.keys, F.explode("_remembered").alias("_packed")
        )
        parsed_row = F.from_json(
            "_packed", self.rows.drop(*self.keys).schema, _LOSSLESS_JSON_OPTIONS
        )
        return history_df.select(*self.keys, F.inline(F.array(parsed_row))).select(
            *self.rows.columns
        )
