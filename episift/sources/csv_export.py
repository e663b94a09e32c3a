"""Export reports as sorted, timestamped CSV files that round-trip losslessly."""

import itertools
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from episift.sources.folders import ManagedFolder, SharedPath
from episift.sources.positions import with_file_position

# Timestamp suffix for export names, e.g. 2024-Mar-05-14-30.
TIMESTAMP_FORMAT = "%Y-%b-%d-%H-%M"

# Null is written as an empty field and an empty string as "". Embedded quotes are doubled, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's reader parses "" as null unless given another null marker. These are Unicode noncharacters.
_UNUSED_NULL_MARKER = "\ufdd0\ufdd1"

_STAGING_DIR = "_drafts"
_MANIFEST_FILE = "_list.json"


class CsvExporter:
    """Stages the CSV exports of one run. A no-op if no export directory is configured."""

    def __init__(self, staging_dir: ManagedFolder | None):
        self._drafts = staging_dir
        self.locations: dict[str, str] = {}
        """The published path of each report, populated when the run completes."""

    def add(
        self, name: str, report_df: DataFrame, sort_columns: Sequence[Column]
    ) -> None:
        """Export a report as a directory of CSV files with headers, sorted by ``sort_columns`` in file name order."""
        if self._drafts is not None:
            report_df.orderBy(*sort_columns).write.options(**_DIALECT).csv(
                f"{self._drafts.location}/{name}", lineSep="\n"
            )


@contextmanager
def exporting(
    spark: SparkSession, folder: str | None, run_time: datetime | None = None
) -> Iterator[CsvExporter]:
    """Stage exports and publish them as ``results_<report><timestamp>`` once the block succeeds.

    All share one timestamp. Earlier exports are never overwritten: a second run in the same minute appends ``_2``.
    The manifest is staged before the first report is published, and moved to ``_complete<timestamp>.json``
    after the last. If a run is interrupted in between, the next run finishes publishing its reports first.
    """
    if folder is None:
        yield CsvExporter(None)
        return
    timestamp = (run_time or datetime.now()).strftime(TIMESTAMP_FORMAT)
    target_dir = SharedPath(spark, folder)
    for name in target_dir.names():
        if (
            name.startswith(_STAGING_DIR)
            and (target_dir / name / _MANIFEST_FILE).exists()
        ):
            _publish_staged_reports(target_dir / name, target_dir)
    staging_dir = ManagedFolder(spark, target_dir.location, _STAGING_DIR)
    exporter = CsvExporter(staging_dir)
    try:
        yield exporter
        report_names = staging_dir.names()
        existing_names = target_dir.names()
        candidate_suffixes = itertools.chain(
            [timestamp], (f"{timestamp}_{attempt}" for attempt in itertools.count(2))
        )
        suffix = next(
            suffix
            for suffix in candidate_suffixes
            if not any(
                name.removesuffix(".json").endswith(suffix) for name in existing_names
            )
        )
        manifest = {
            "stamp": suffix,
            "reports": {name: f"results_{name}{suffix}" for name in report_names},
        }
        (staging_dir / f"{_MANIFEST_FILE}.draft").write_text(json.dumps(manifest))
    except BaseException:
        staging_dir.remove()
        raise
    staging_dir.publish(f"{_MANIFEST_FILE}.draft", staging_dir / _MANIFEST_FILE)
    exporter.locations = _publish_staged_reports(staging_dir, target_dir)
    staging_dir.remove()


def _publish_staged_reports(
    staging_dir: SharedPath, target_dir: SharedPath
) -> dict[str, str]:
    """Publish the remaining staged reports and their manifest, and return the path of every report it lists."""
    manifest = json.loads((staging_dir / _MANIFEST_FILE).read_text())
    for name in sorted(manifest["reports"].keys() & staging_dir.names()):
        staging_dir.publish(name, target_dir / manifest["reports"][name])
    staging_dir.publish(
        _MANIFEST_FILE, target_dir / f"_complete{manifest['stamp']}.json"
    )
    return {
        name: f"{target_dir.location}/{final_name}"
        for name, final_name in manifest["reports"].items()
    }


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with the given schema, prepending each row's 1-based position as ``row_no``."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    df = reader.csv(
        path,
        multiLine=True,
        lineSep="\n",
        nullValue=_UNUSED_NULL_MARKER,
        mode="FAILFAST",
    )
    return with_file_position(df, row_overall="row_no").select("row_no", *schema.names)
