import os
from pathlib import Path

import pytest

from episift import settings
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = settings.build_session(
        "episift tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The optimising JIT compiler and call-site capture are not worth their overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session that forces the large-data code paths: small groups count as skewed and broadcasts are disabled."""
    session = spark.newSession()
    session.conf.set(settings.SKEWED_GROUP_MIN_ROWS, "1")
    session.conf.set(settings.BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward tables")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)
