"""Code column definitions and report groupings."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.functions.dates import iso_year
from episift.sources.schemas import numbered_fields

PROVIDER_COLUMN = "healthcare_provider"

WeekYear = Literal["calendar", "iso"]


@dataclass(frozen=True)
class CodeFields:
    """The diagnosis and operation columns of a table."""

    diagnoses: Sequence[str]
    operations: Sequence[str]

    @classmethod
    def numbered(cls, num_diagnoses: int, num_operations: int) -> "CodeFields":
        """Create fields with the standard column names, starting at ``diag_01`` and ``oper_01``."""
        return cls(
            numbered_fields("diag", num_diagnoses),
            numbered_fields("oper", num_operations),
        )

    @property
    def all(self) -> tuple[str, ...]:
        """Diagnosis fields followed by operation fields."""
        return (*self.diagnoses, *self.operations)

    @property
    def by_kind(self) -> dict[str, Sequence[str]]:
        """Diagnosis and operation fields, keyed by their ``kind`` in the code catalog."""
        return {"diag": self.diagnoses, "oper": self.operations}


STANDARD_FIELDS = CodeFields.numbered(3, 2)
FULL_WIDTH_FIELDS = CodeFields.numbered(20, 24)


@dataclass(frozen=True)
class Grouping:
    """A report's grouping columns: time (finest first) and provider.

    If ``date`` is set, the time columns are derived from that column by :func:`with_time_parts`.
    """

    time: tuple[str, ...]
    date: str | None = None
    week_year: WeekYear = "calendar"
    provider: str = PROVIDER_COLUMN

    def with_time(self, records: DataFrame) -> DataFrame:
        """Add the derived time columns if ``date`` is set; otherwise return the records unchanged."""
        return (
            with_time_parts(records, self.date, self.week_year)
            if self.date
            else records
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """Grouping columns at the finest grain."""
        return (self.provider, *self.time)

    def grains(self, with_general: bool = False) -> dict[str, tuple[str, ...]]:
        """Map each grain name to its grouping columns, finest first. The ``general`` grain has no columns."""
        time_name = self.date or self.time[0]
        grains = {
            f"provider_{time_name}": self.columns,
            "provider": (self.provider,),
            time_name: self.time,
        }
        return grains | ({"general": ()} if with_general else {})


BY_YEAR = Grouping(("year",))
BY_WEEK = Grouping(("week", "year"), date="admission_date")
BY_ISO_WEEK = Grouping(("week", "year"), date="admission_date", week_year="iso")


def with_time_parts(
    records: DataFrame,
    date_col: str = "admission_date",
    week_year: WeekYear = "calendar",
) -> DataFrame:
    """Add ``year``, ``month`` and ISO ``week`` columns derived from ``date_col``.

    With the calendar year, 2021-01-01 falls in week 53 of 2021; with the ISO year, in week 53 of 2020.
    """
    year = {"calendar": F.year, "iso": iso_year}[week_year](date_col)
    return records.withColumns(
        {"year": year, "month": F.month(date_col), "week": F.weekofyear(date_col)}
    )
