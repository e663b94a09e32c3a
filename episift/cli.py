"""Command-line interface: ``python -m episift <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from episift.codes import queries as code_queries
from episift.codes.fields import BY_ISO_WEEK, BY_WEEK, BY_YEAR, CodeFields
from episift.duplicates import queries as duplicate_queries
from episift.duplicates.families import HEALTH_DEDUP_RULE, FamilyRule
from episift.learning import queries as learning_queries
from episift.maternity import queries as maternity_queries
from episift.maternity.checks import record_checks
from episift.maternity.scoring import Scoring
from episift.operators.checks import Weights
from episift.plans import (
    birth_register,
    code_analysis,
    deduplication,
    loading,
    publishing,
    quality_scoring,
    sharing,
)
from episift.plans import queries as job_queries
from episift.plans.release_changes import release_results
from episift.settings import build_session
from episift.sources.csv_files import CsvFiles
from episift.sources.output import OutputFolder, Tables
from episift.sources.positions import with_file_position
from episift.sources.releases import PinnedRelease, PublishedFolder, ReleaseSeries
from episift.sources.retention import find_unreferenced_files
from episift.sources.tables import read_table
from episift.streaming import queries as stream_queries

_QUERY_MODULES = (
    job_queries,
    duplicate_queries,
    maternity_queries,
    code_queries,
    stream_queries,
    learning_queries,
)
_GROUPINGS = {"year": BY_YEAR, "week": BY_WEEK, "iso-week": BY_ISO_WEEK}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions by name. Each takes a Spark session and an input table directory."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output table paths. Exit with status 1 on missing or invalid input."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in get_query_registry().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command in ("unused", "verify"):
        options.run(build_session(), options)
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        tables = options.run(build_session(), options)
    except (ValueError, AnalysisException) as exc:
        raise SystemExit(
            f"Stopped, and nothing was changed. {str(exc).splitlines()[0]}"
        ) from exc
    if options.database:
        tables.publish_views(options.database)
    for name in tables.names():
        print(name, *tables.paths(name), sep="\t")


def _read_with_row_id(spark: SparkSession, location: str, row_id: str) -> DataFrame:
    """Read Parquet files, deriving a unique ``row_id`` from file position if the column is missing."""
    df = spark.read.parquet(location)
    return df if row_id in df.columns else with_file_position(df, row_overall=row_id)


def _deduplicate(spark: SparkSession, options: argparse.Namespace) -> Tables:
    rule = FamilyRule(options.key, options.row_id, options.fields, options.collation)
    records = _read_with_row_id(spark, options.input, rule.row_id)
    return deduplication.run_deduplication(
        records, options.output, rule, options.ties, options.strict_keys
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> Tables:
    checks = record_checks(options.slot_aware)
    config = Scoring(
        Weights(*options.weights),
        checks,
        options.intervals_skip_duplicates,
        options.collation,
    )
    job_args = (options.output, config, options.strict, options.buckets)
    if options.csv:
        return quality_scoring.run_scoring_on_csv(
            spark, CsvFiles(options.input), *job_args
        )
    return quality_scoring.run_scoring(
        _read_with_row_id(spark, options.input, "source_row"), *job_args
    )


def _register_births(spark: SparkSession, options: argparse.Namespace) -> Tables:
    return birth_register.run_birth_register(
        _read_with_row_id(spark, options.input, "source_row"), options.output
    )


def _analyse_codes(spark: SparkSession, options: argparse.Namespace) -> Tables:
    fields = CodeFields.numbered(*options.fields)
    grouping = _GROUPINGS[options.by]
    analysis = code_analysis.CodeAnalysis(
        fields, grouping, options.count, options.general, options.strict_keys
    )
    job_args = (options.output, options.export, analysis)
    if options.csv:
        return code_analysis.run_code_analysis_on_csv(
            spark, CsvFiles(options.input), *job_args, options.strict
        )
    return code_analysis.run_code_analysis(spark.read.parquet(options.input), *job_args)


def _share(spark: SparkSession, options: argparse.Namespace) -> Tables:
    report_args = (
        options.min_count,
        CodeFields.numbered(*options.fields),
        _GROUPINGS[options.by],
    )
    sharing.publish_code_counts(
        spark.read.parquet(options.input), options.output, options.export, *report_args
    )
    return OutputFolder(spark, options.output).tables()


def _load(spark: SparkSession, options: argparse.Namespace) -> Tables:
    return loading.LOADERS[options.layout](
        spark, CsvFiles(options.input), options.output, options.strict
    )


def _publish(
    spark: SparkSession, options: argparse.Namespace
) -> PublishedFolder | ReleaseSeries:
    inputs = (
        read_table(spark, options.input, name) for name in publishing.INPUT_TABLES
    )
    return (
        release_results if options.command == "release" else publishing.publish_results
    )(*inputs, options.output)


def _list_unused(spark: SparkSession, options: argparse.Namespace) -> None:
    series_files = ReleaseSeries(spark, options.output).unused_files(options.keep)
    release_files = PublishedFolder(spark, options.output).unused_files() | series_files
    for location, size in chain(
        release_files.items(),
        find_unreferenced_files(spark, options.output, options.keep),
    ):
        print(size, location, sep="\t")


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    def check_integrity(release: PinnedRelease) -> tuple[PinnedRelease, dict[str, str]]:
        return release, release.damaged_tables()

    release, corrupt_tables = PublishedFolder(spark, options.output).read_together(
        check_integrity
    )
    try:
        if options.number is not None or not release.names():
            release, corrupt_tables = check_integrity(
                ReleaseSeries(spark, options.output).pin(options.number)
            )
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
    if corrupt_tables:
        raise SystemExit(
            "\n".join(f"{name}: {reason}" for name, reason in corrupt_tables.items())
        )
    release_label = f"release {release.number}" if release.number else options.output
    print(f"All {len(release.names())} tables of {release_label} are as released.")


def _query(spark: SparkSession, options: argparse.Namespace) -> Tables:
    query = get_query_registry()[options.name]
    extra_args = (
        [f"{options.output}/{options.name}"]
        if "output_dir" in inspect.signature(query).parameters
        else []
    )
    output = OutputFolder(spark, options.output)
    with output.update() as update:
        update.replace(options.name, query(spark, options.input, *extra_args))
    return output.tables()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="episift", description="Quality and coding analysis of episode records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, handler: Callable, summary: str, input_help: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument("input", help=input_help)
        command.add_argument("output", help="folder for the resulting tables")
        command.set_defaults(run=handler)
        return command

    dedup = add_job("dedup", _deduplicate, "flag duplicate records", "Parquet records")
    dedup.add_argument(
        "--key",
        nargs="+",
        default=HEALTH_DEDUP_RULE.key,
        help="columns that duplicates agree in",
    )
    dedup.add_argument(
        "--fields",
        nargs="+",
        default=HEALTH_DEDUP_RULE.fields,
        help="columns to keep and count as filled",
    )
    dedup.add_argument(
        "--row-id",
        default=HEALTH_DEDUP_RULE.row_id,
        help="unique column that orders rows; added if absent",
    )
    dedup.add_argument(
        "--ties",
        choices=["all", "first"],
        default="all",
        help="which equally filled rows to flag",
    )

    score = add_job(
        "score",
        _score,
        "score the quality of maternity episodes",
        "Parquet episodes, or CSV files",
    )
    score.add_argument(
        "--weights",
        nargs=3,
        type=int,
        default=[1, 10, 100],
        metavar=("FIELD", "INTRA", "INTER"),
    )
    score.add_argument(
        "--slot-aware",
        action="store_true",
        help="expect slots beyond the number of babies to be empty",
    )
    score.add_argument(
        "--intervals-skip-duplicates",
        action="store_true",
        help="time births between first copies only",
    )
    score.add_argument(
        "--buckets",
        type=int,
        help="bucket the tables by episode, for joins without a shuffle",
    )

    births = add_job(
        "births",
        _register_births,
        "build a register of live births",
        "Parquet episodes",
    )

    codes = add_job(
        "codes",
        _analyse_codes,
        "report on codes and their co-location",
        "Parquet records, or CSV files",
    )
    codes.add_argument(
        "--count",
        choices=["distinct", "occurrence"],
        default="distinct",
        help="single-code measure",
    )
    codes.add_argument(
        "--general", action="store_true", help="add reports without provider or time"
    )

    share = add_job(
        "share",
        _share,
        "count codes for outside readers, hiding small counts",
        "Parquet records",
    )
    share.add_argument(
        "--min-count", type=int, default=5, help="the smallest count that may be shown"
    )

    load = add_job(
        "load",
        _load,
        "load submitted CSV files into a typed table",
        "CSV file, folder or pattern",
    )
    load.add_argument("--layout", choices=list(loading.LOADERS), required=True)

    for command in (codes, share):
        command.add_argument(
            "--by",
            choices=list(_GROUPINGS),
            default="year",
            help="weeks come from admission_date",
        )
        command.add_argument(
            "--fields",
            nargs=2,
            type=int,
            default=[3, 2],
            metavar=("DIAGNOSES", "OPERATIONS"),
        )
        command.add_argument(
            "--export", metavar="FOLDER", help="also export the reports as CSV"
        )
    for command in (dedup, score):
        command.add_argument(
            "--collation",
            help="number families in this order of text, such as en, not by code point",
        )
    for command in (dedup, codes):
        command.add_argument(
            "--strict-keys",
            action="store_true",
            help="stop if a result has a repeated or null key",
        )
    for command in (score, codes):
        command.add_argument(
            "--csv", action="store_true", help="the input is submitted CSV files"
        )
    for command in (score, codes, load):
        command.add_argument(
            "--strict",
            action="store_true",
            help="stop on bad input instead of setting it aside",
        )

    publish = add_job(
        "publish",
        _publish,
        "publish all three jobs' results under fixed names",
        "folder of input tables",
    )
    release = add_job(
        "release",
        _publish,
        "switch all results in one step, with their changes",
        "folder of input tables",
    )
    for command in (publish, release):
        command.set_defaults(database=None)
    unused = subparsers.add_parser(
        "unused",
        help="list the files of earlier runs and releases that can go, with sizes",
    )
    unused.add_argument("output")
    unused.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many of the newest commits or releases are in use",
    )
    unused.set_defaults(run=_list_unused)
    verify = subparsers.add_parser(
        "verify", help="hold every table of a release against its checksum"
    )
    verify.add_argument("output")
    verify.add_argument(
        "--number",
        type=int,
        help="the release of a series to verify, if not the newest",
    )
    verify.set_defaults(run=_verify)

    query = add_job(
        "query", _query, "store the result of a named query", "folder of input tables"
    )
    query.add_argument(
        "--name", choices=list(get_query_registry()), required=True, metavar="NAME"
    )
    subparsers.add_parser("queries", help="list the named queries")

    tables = subparsers.add_parser(
        "tables", help="show where the current tables of an output folder are"
    )
    tables.add_argument("output")
    tables.set_defaults(
        run=lambda spark, options: OutputFolder(spark, options.output).tables()
    )
    for command in (dedup, score, births, codes, share, load, query, tables):
        command.add_argument(
            "--database",
            help="also name the tables in this database of Spark's catalog, as views",
        )
    return parser
