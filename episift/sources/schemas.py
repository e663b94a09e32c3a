"""The declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _typed_fields(data_type: DataType, names: Iterable[str]) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _typed_fields(StringType(), names)


def _date_fields(*names: str) -> list[StructField]:
    return _typed_fields(DateType(), names)


def _integer_fields(*names: str) -> list[StructField]:
    return _typed_fields(IntegerType(), names)


def _long_fields(*names: str) -> list[StructField]:
    return _typed_fields(LongType(), names)


def _timestamp_fields(*names: str) -> list[StructField]:
    return _typed_fields(TimestampType(), names)


def numbered_fields(prefix: str, count: int) -> tuple[str, ...]:
    """Return sequentially numbered code field names, such as ``diag_01``, ``diag_02``, ``diag_03``."""
    return tuple(f"{prefix}_{number:02d}" for number in range(1, count + 1))


BABY_SLOTS = (1, 2, 3)
BABY_TEXT_FIELDS = (
    "biresus",
    "delstat",
    "birorder",
    "birstat",
    "birweit",
    "delmeth",
    "delplace",
    "gestat",
    "sexbaby",
)


def _baby_fields(slot: int) -> list[StructField]:
    return _date_fields(f"dobbaby{slot}") + _string_fields(
        *(f"{field}{slot}" for field in BABY_TEXT_FIELDS)
    )


_CODING_FIELDS = _string_fields(
    "healthcare_provider", *numbered_fields("diag", 3), *numbered_fields("oper", 2)
)

PATIENT_RECORD = StructType(
    _string_fields("patient_id") + _integer_fields("year") + _CODING_FIELDS
)
ADMISSION_RECORD = StructType(
    _string_fields("patient_id") + _date_fields("admission_date") + _CODING_FIELDS
)
HEALTH_RECORD = StructType(
    _string_fields("patient_id")
    + _date_fields("dob", "epistart", "epiend")
    + _string_fields("sex", "ethnicity", *numbered_fields("diag", 3))
)
MATERNITY_RECORD = StructType(
    _integer_fields("year")
    + _string_fields("extract_hes_id", "description")
    + _date_fields("dob")
    + _string_fields("ethnos")
    + _date_fields("admidate")
    + _string_fields("procode", "sex", "epitype")
    + _date_fields("epistart", "epiend")
    + _string_fields("epiorder", "matage", "numbaby")
    + [field for slot in BABY_SLOTS for field in _baby_fields(slot)]
)

TABLES = {
    "patient_records": PATIENT_RECORD,
    "admission_records": StructType(
        _long_fields("admission_id")
        + ADMISSION_RECORD.fields
        + _timestamp_fields("received_at")
    ),
    "coded_episodes": StructType(
        _long_fields("episode_id")
        + _string_fields("patient_id")
        + _integer_fields("year")
        + _string_fields(
            "healthcare_provider",
            *numbered_fields("diag", 20),
            *numbered_fields("oper", 24),
        )
    ),
    "health_records": StructType(
        _long_fields("record_id")
        + HEALTH_RECORD.fields
        + _timestamp_fields("received_at")
    ),
    "reviewed_pairs": StructType(
        _long_fields("pair_id", "left_record_id", "right_record_id")
        + _integer_fields("same_episode")
    ),
    "maternity_episodes": StructType(
        _long_fields("source_row") + MATERNITY_RECORD.fields
    ),
    "maternity_corrections": StructType(
        _long_fields("correction_id", "source_row")
        + _string_fields("change_kind")
        + _timestamp_fields("corrected_at")
        + MATERNITY_RECORD.fields
    ),
    "extract_lines": StructType(
        _long_fields("line_id")
        + _string_fields("file_name", "layout")
        + _integer_fields("line_no")
        + _string_fields("line_text")
    ),
    "code_catalog": StructType(
        _string_fields("code", "kind", "parent_code", "only_sex")
        + _integer_fields("min_repeat_days", "last_valid_year")
    ),
    "providers": StructType(
        _string_fields("healthcare_provider", "provider_name", "area")
    ),
    "birth_weight_limits": StructType(
        _integer_fields("sexbaby", "gestat", "min_grams", "max_grams")
    ),
    "check_rules": StructType(
        _long_fields("rule_id")
        + _string_fields("field_name", "match_text")
        + _integer_fields("min_value", "max_value", "score")
    ),
}


def assert_has_columns(actual: StructType, expected: StructType) -> None:
    """Raise ``ValueError`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    mismatched_fields = [
        field.simpleString()
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatched_fields:
        raise ValueError(
            f"The input lacks these columns, or has them in another type: {', '.join(mismatched_fields)}"
        )
