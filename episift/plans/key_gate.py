"""Strict mode: a job's tables are committed only if they all pass primary key validation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from episift.functions.sql_text import literal
from episift.operators.keys import KeyViolationError
from episift.sources.output import OutputFolder, Tables, Transaction

KEY_CHECKS = "key_checks"


@dataclass(frozen=True)
class KeyedTable:
    """A table in a transaction, with its primary key and its :func:`episift.operators.keys.key_violations`."""

    name: str
    key: Sequence[str]
    violations: DataFrame


class KeyValidationError(KeyViolationError):
    """Raised when a job fails key validation. ``checks`` holds all ``key_checks`` rows, including those that passed."""

    def __init__(self, checks: Sequence[Row]):
        messages = (
            f"The key ({check.key}) of {check.table_name} has {check.repeated_keys} repeated values"
            f" and {check.null_key_rows} rows with a null part."
            for check in checks
            if not check.passes
        )
        super().__init__(" ".join(messages))
        self.checks = checks


def enforce_keys(txn: Transaction, tables: Sequence[KeyedTable]) -> None:
    """Write each table's row, duplicate key and null key counts to ``key_checks``, and raise if any check fails."""
    checks = txn.replace(
        KEY_CHECKS,
        reduce(
            DataFrame.union, (_summarise_key_violations(txn, table) for table in tables)
        ),
    ).collect()
    if not all(check.passes for check in checks):
        raise KeyValidationError(sorted(checks))


def run_and_report_key_checks(
    spark: SparkSession, strict_job: Callable[[str], Tables], output_dir: str
) -> DataFrame:
    """Run a strict job and return its key checks, with the job's ``outcome`` and each table's ``stored_rows`` afterwards."""
    try:
        checks, outcome = strict_job(output_dir).read(KEY_CHECKS).collect(), "stored"
    except KeyValidationError as exc:
        checks, outcome = exc.checks, "stopped"
    snapshot = OutputFolder(spark, output_dir).tables()

    def build_report_row(check: Row) -> DataFrame:
        table = (
            snapshot.read(check.table_name)
            if check.table_name in snapshot
            else spark.range(0)
        )
        count_exprs = (
            f"{check[name]}L AS {name}"
            for name in ("computed_rows", "repeated_keys", "null_key_rows")
        )
        name_expr = f"{literal(check.table_name)} AS table_name"
        outcome_expr = f"{literal(outcome)} AS outcome"
        return table.selectExpr(
            name_expr, *count_exprs, outcome_expr, "count(*) AS stored_rows"
        )

    return reduce(DataFrame.union, map(build_report_row, checks))


def _summarise_key_violations(txn: Transaction, table: KeyedTable) -> DataFrame:
    summary = table.violations.selectExpr(
        f"{literal(table.name)} AS table_name",
        f"{literal(', '.join(table.key))} AS key",
        "count_if(is_repeated) AS repeated_keys",
        "coalesce(sum(if(has_null, records, 0)), 0) AS null_key_rows",
        "count(*) = 0 AS passes",
    )
    return summary.withColumn(
        "computed_rows", txn.read(table.name).selectExpr("count(*)").scalar()
    )
