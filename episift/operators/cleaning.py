"""Clean raw string columns using a declarative spec and report cast failures."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.sql_text import break_codegen_if_wide
from episift.functions.text import blank_to_null, default_if_blank, recode, whole_number


class CastError(ValueError):
    """Raised in strict mode when a value cannot be cast to an integer."""


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning rules for raw string columns. Defaults and recodes are applied first, to untrimmed values."""

    text: Sequence[str] = ()
    integers: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    recodes: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


def normalise_columns(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Apply defaults and recodes, and convert blanks to null in the spec's other columns, without casting."""
    other_cols = [
        name
        for name in (*spec.text, *spec.integers)
        if name not in spec.defaults and name not in spec.recodes
    ]
    return _apply_recodes_and_defaults(df, spec).withColumns(
        {name: blank_to_null(name) for name in other_cols}
    )


def clean_columns(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Trim strings and cast integers in raw or normalised data. Blank or uncastable values become null."""
    cleaned_cols = {name: blank_to_null(name) for name in spec.text} | {
        name: whole_number(name) for name in spec.integers
    }
    # A codegen barrier on one column keeps a wide projection out of the scan's generated method, which would grow too large.
    codegen_barrier = F.expr(break_codegen_if_wide("true", len(cleaned_cols)))
    projection = {
        name: expr if index else F.when(codegen_barrier, expr)
        for index, (name, expr) in enumerate(cleaned_cols.items())
    }
    return _apply_recodes_and_defaults(df, spec).withColumns(projection)


def find_cast_failures(df: DataFrame, spec: CleaningSpec, row_id: str) -> DataFrame:
    """Return the non-blank values :func:`clean_columns` cannot cast, per field, with their count and minimum ``row_id``."""
    return (
        _apply_recodes_and_defaults(df, spec)
        .unpivot(row_id, list(spec.integers), "field_name", "raw_value")
        .where(F.expr("trim(raw_value) <> ''") & whole_number("raw_value").isNull())
        .groupBy("field_name", "raw_value")
        .agg(F.count("*").alias("occurrences"), F.min(row_id).alias(f"first_{row_id}"))
    )


def assert_no_cast_failures(failures_df: DataFrame) -> None:
    """Raise :class:`CastError` with up to three examples if :func:`find_cast_failures` returned any rows."""
    examples = failures_df.take(3)
    if examples:
        raise CastError(
            f"Some values are not integers, as in {[row.asDict() for row in examples]}"
        )


def _apply_recodes_and_defaults(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    recoded_df = df.withColumns(
        {name: recode(name, mapping) for name, mapping in spec.recodes.items()}
    )
    return recoded_df.withColumns(
        {
            name: default_if_blank(name, default)
            for name, default in spec.defaults.items()
        }
    )
