"""Data quality findings that are recorded without failing the job."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from episift.sources.output import Transaction

_log = logging.getLogger("episift")


def store_findings(txn: Transaction, table_name: str, findings: DataFrame) -> DataFrame:
    """Write findings to a table for review, log a warning with the row count if nonzero, and return the stored table."""
    observation = Observation()
    stored_df = txn.replace(
        table_name, findings.observe(observation, F.expr("count(*) AS rows"))
    )
    if observation.get["rows"]:
        _log.warning("%s: %d rows", table_name, observation.get["rows"])
    return stored_df
