"""Deterministic train/holdout split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from episift.functions.sql_text import quoted

HOLDOUT_MODULUS = 5


def is_holdout(id_column: str) -> Column:
    """Flag every fifth id as holdout. These rows are excluded from training but still scored for evaluation."""
    return F.expr(f"{quoted(id_column)} % {HOLDOUT_MODULUS} = 0")
