"""The CSV layouts that providers submit, and strict parsing of lines against them.

Fields are comma-separated. Each either contains no quotes or is fully double-quoted with embedded
quotes doubled. An empty unquoted field is null, and an empty quoted field is an empty string. Strings
are kept verbatim, integers may be signed or padded with spaces, and dates are ``dd/MM/yyyy``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from episift.functions.dates import day_first_date
from episift.functions.sql_text import (
    break_codegen_if_wide,
    literal,
    build_select_exprs,
)
from episift.functions.text import whole_number
from episift.sources import schemas

IS_HEADER = "line_no = 1"
REJECT_COLUMNS = ("line_id", "file_name", "line_no", "reason", "line_text")

_FIELD = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'


class BadLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


@dataclass(frozen=True)
class Layout:
    """The declared schema of one file type and its required (non-null) integer fields."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()

    def fields_of(self, data_type: DataType) -> list[str]:
        """Return the names of the fields with the given data type."""
        return [field.name for field in self.schema if field.dataType == data_type]

    def with_code_fields(self, code_fields: Sequence[str]) -> "Layout":
        """Return a copy of the layout that ends in ``code_fields`` instead of the standard five code fields."""
        non_code_fields = [
            field
            for field in self.schema
            if not field.name.startswith(("diag_", "oper_"))
        ]
        return replace(
            self,
            schema=StructType(
                non_code_fields
                + [StructField(name, StringType()) for name in code_fields]
            ),
        )


PATIENT = Layout("patient", schemas.PATIENT_RECORD)
ADMISSION = Layout("admission", schemas.ADMISSION_RECORD)
MATERNITY = Layout("maternity", schemas.MATERNITY_RECORD, required=("year",))
LAYOUTS = (PATIENT, ADMISSION, MATERNITY)


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``line_text`` into typed columns and record the first validation failure in ``reason``.

    The reason is null for a valid line, and otherwise ``quoting``, ``field_count``, ``bad_<field>``
    for an integer, ``missing_<field>`` or ``bad_date``. Only rejected lines retain their ``line_text``.
    """
    split_sql = rf"""CASE
        WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
        WHEN line_text RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z' THEN regexp_extract_all(',' || line_text, ',({_FIELD})')
        END"""
    # The generator blocks predicate pushdown, which would re-split the line for each field a later filter references.
    split_df = lines_df.selectExpr("*", f"explode(array({split_sql})) AS fields")
    raw_fields = {
        name: f"get(fields, {index})" for index, name in enumerate(layout.schema.names)
    }
    unquoted_df = split_df.selectExpr(
        "*",
        *build_select_exprs(
            {name: _unquote_sql(field) for name, field in raw_fields.items()}
        ),
    )

    integer_fields = layout.fields_of(IntegerType())
    date_fields = layout.fields_of(DateType())
    typed_columns = {name: whole_number(name) for name in integer_fields} | {
        name: day_first_date(name) for name in date_fields
    }
    reason_clauses = [
        "WHEN fields IS NULL THEN 'quoting'",
        f"WHEN size(fields) <> {len(raw_fields)} THEN 'field_count'",
        *(
            f"WHEN {raw_fields[name]} <> '' AND {name} IS NULL THEN 'bad_{name}'"
            for name in integer_fields
        ),
        *(
            f"WHEN {raw_fields[name]} = '' THEN 'missing_{name}'"
            for name in layout.required
        ),
        *(
            f"WHEN {raw_fields[name]} <> '' AND {name} IS NULL THEN 'bad_date'"
            for name in date_fields
        ),
    ]
    reason = F.expr(
        break_codegen_if_wide(f"CASE {' '.join(reason_clauses)} END", len(raw_fields))
    )
    validated_df = unquoted_df.withColumns(typed_columns).withColumn("reason", reason)
    return validated_df.selectExpr(
        "* EXCEPT (fields, line_text)",
        "if(reason IS NULL, NULL, line_text) AS line_text",
    )


def get_accepted_records(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the valid records with their ``line_id``."""
    return parsed_df.where("reason IS NULL").select("line_id", *layout.schema.names)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(*REJECT_COLUMNS)


def assert_no_bad_lines(parsed_df: DataFrame) -> None:
    """Raise :class:`BadLineError` for the first malformed line, if any."""
    if line := get_rejected_lines(parsed_df).orderBy("line_id").first():
        raise BadLineError(f"{line.file_name}, line {line.line_no}: {line.reason}")


def filter_by_layout(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines whose ``layout`` column matches the given layout."""
    return lines_df.where(f"layout = {literal(layout.name)}")


def get_all_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines of all known layouts, validating each against its own layout. Headers are skipped."""
    data_lines_df = lines_df.where(f"NOT {IS_HEADER}")
    return reduce(
        DataFrame.union,
        (
            get_rejected_lines(
                parse_lines(filter_by_layout(data_lines_df, layout), layout)
            )
            for layout in LAYOUTS
        ),
    )


def _unquote_sql(field: str) -> str:
    unescaped_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({field}, '"') THEN {unescaped_sql} WHEN {field} <> '' THEN {field} END"""
