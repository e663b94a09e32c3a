"""Shared test helpers."""

import re
import uuid
from datetime import date

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from episift.sources.schemas import TABLES


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def records(ids, table, **values):
    """Build one input table row per ``id`` from the given SQL expressions. Other columns are null."""
    columns = (
        F.expr(values.get(field.name, "NULL")).cast(field.dataType)
        for field in TABLES[table]
    )
    return ids.select(*columns).toDF(*TABLES[table].names)


def tuples(rows, *columns):
    """Collect the given columns (all by default) as a list of tuples, sorted with nulls last."""
    table = (rows.selectExpr(*columns) if columns else rows).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=nulls_last
    )


def nulls_last(values):
    return [(value is None, value) for value in values]


def run_sql(data_dir, sql, **tables):
    """Run a DuckDB query over the tables in ``data_dir`` and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(rows, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual = rows.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns])
        for table in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        if name in exact_columns:
            assert actual[name].equals(expected[name]), (
                name,
                _first_difference(actual, expected, exact_columns),
            )
        else:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )


def _first_difference(actual, expected, columns):
    pairs = zip(
        actual.select(columns).to_pylist(), expected.select(columns).to_pylist()
    )
    return next(pair for pair in pairs if pair[0] != pair[1])


def measure_bytes_read(spark, action):
    """Return the number of bytes Spark reads from local files while ``action`` runs.

    The session must come from :func:`create_metered_session`.
    """
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    action()
    return statistics.getLong("bytesRead") - bytes_before


def create_metered_session(spark):
    """Create a session with Parquet vectored I/O disabled, since it bypasses Hadoop's read statistics."""
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    return session


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs triggered by ``action``."""
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(job_group_id))


def make_baby(slot, birth_date, **changes):
    """Build the raw fields for a healthy baby in the given slot."""
    fields = dict(
        dobbaby=birth_date,
        biresus="1",
        delstat="1",
        birorder="1",
        birstat="1",
        birweit="2000",
    )
    fields |= dict(delmeth="0", delplace="0", gestat="37", sexbaby="1") | changes
    return {f"{name}{slot}": value for name, value in fields.items()}


def make_episode(source_row, mother_id="M1", admitted=date(2016, 5, 15), **changes):
    """Build a synthetic raw single-birth episode that fails no checks by default."""
    birth_date, end_date = (
        date.fromordinal(admitted.toordinal() + days) for days in (1, 2)
    )
    fields = dict(
        source_row=source_row,
        year=admitted.year,
        extract_hes_id=mother_id,
        dob=date(1982, 1, 1),
        ethnos="A",
    )
    fields |= dict(
        admidate=admitted,
        procode="P1",
        sex="F",
        epitype="2",
        epistart=admitted,
        epiend=end_date,
    )
    return fields | dict(epiorder="1", numbaby="1") | make_baby(1, birth_date) | changes


def create_session(spark, options):
    """Create a new session with the given config overrides."""
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, value)
    return session


def get_physical_plan(rows):
    """Return the physical plan of a DataFrame as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_fixed_shuffle_partitions(rows, column):
    """Return the largest partition count among shuffles on ``column`` that AQE cannot coalesce, or 0 if none."""
    counts = re.findall(
        rf"Exchange hashpartitioning\({column}#[^)]*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(rows),
    )
    return max(map(int, counts), default=0)
