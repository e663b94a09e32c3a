"""Update reports incrementally by adding each batch's counts, without rescanning earlier records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episift.codes.counts import unpivot_codes
from episift.codes.fields import PROVIDER_COLUMN, STANDARD_FIELDS, with_time_parts
from episift.operators.joins import Lookup
from episift.operators.redeliveries import deduplicate_by_id
from episift.plans.concurrency import in_background
from episift.plans.deliveries import merge_idempotently, with_change_metadata
from episift.sources.folders import materialize
from episift.sources.output import Tables, Transaction
from episift.sources.table_layouts import Sharded, Sorted, TableLayout

YEARLY_CODE_REPORT = "yearly_code_report"
COUNTED_ADMISSIONS = "counted_admissions"


def add_to_table(
    update: Transaction,
    name: str,
    additions: DataFrame,
    key: Sequence[str],
    layout: TableLayout = TableLayout(),
) -> None:
    """Add count deltas (one row per key) to a table, reading only affected shards and upserting only affected keys."""
    if name not in update:
        update.append(
            name, with_change_metadata(additions, update, is_new="true"), layout
        )
        return
    measures = [column for column in additions.columns if column not in key]
    additions_lookup = Lookup.stored(additions)
    existing_df = update.read(name, additions_lookup.table).select(
        *key, F.struct(*measures).alias("stored")
    )
    sum_exprs = {
        measure: F.expr(f"{measure} + coalesce(stored.{measure}, 0)")
        for measure in measures
    }
    merged_df = additions_lookup.join_to(existing_df, key).withColumns(sum_exprs)
    update.upsert(
        name,
        with_change_metadata(merged_df, update, is_new="stored IS NULL").drop("stored"),
        key,
    )


def add_code_counts(
    update: Transaction,
    name: str,
    admissions: DataFrame,
    time: Sequence[str],
    shard_by: str,
) -> None:
    """Add new admissions to a report of each code's ``occurrences`` and provider ``frequency`` per period.

    Distinct counts are not additive, so ``<name>_providers`` tracks the providers seen for each code and period,
    and only new providers increment the frequency. Both tables are sharded by ``shard_by``, a time period expression.
    """
    key = [*time, "code"]
    providers_table = f"{name}_providers"
    codes_df = unpivot_codes(
        with_time_parts(admissions), STANDARD_FIELDS.all, [*time, PROVIDER_COLUMN]
    )
    usage_df = codes_df.groupBy(*key, PROVIDER_COLUMN).count()
    if providers_table in update:
        usage_lookup = Lookup.stored(usage_df)
        usage_df = usage_lookup.join_to(
            update.read(providers_table, usage_lookup.table).withColumn(
                "known", F.lit(True)
            ),
            [*key, PROVIDER_COLUMN],
        )
    else:
        usage_df = usage_df.withColumn("known", F.expr("boolean(NULL)"))
    usage_df = materialize(usage_df)
    additions_df = usage_df.groupBy(*key).agg(
        F.expr("sum(count) AS occurrences"),
        F.expr("count_if(known IS NULL) AS frequency"),
    )
    with in_background(admissions.sparkSession) as submit:
        submit(add_to_table, update, name, additions_df, key, Sharded(shard_by))
        submit(
            update.append,
            providers_table,
            usage_df.where("known IS NULL").select(*key, PROVIDER_COLUMN),
            Sharded(shard_by),
        )


def merge_admissions(batch_df: DataFrame, output_dir: str, batch_name: str) -> Tables:
    """Merge a batch into ``yearly_code_report``, counting each admission exactly once even if it is redelivered.

    Counted admission IDs are stored sorted, so only the pages that overlap the batch's IDs are read.
    """
    spark = batch_df.sparkSession

    def merge_batch(update: Transaction) -> None:
        admissions_df = deduplicate_by_id(
            batch_df.select(
                "admission_id", "admission_date", PROVIDER_COLUMN, *STANDARD_FIELDS.all
            )
        )
        if COUNTED_ADMISSIONS in update:
            batch_lookup = Lookup.stored(admissions_df)
            admissions_df = batch_lookup.join_to(
                update.read(COUNTED_ADMISSIONS, batch_lookup.table),
                ["admission_id"],
                "left_anti",
            )
        admissions_df = materialize(admissions_df)
        with in_background(spark) as submit:
            submit(
                add_code_counts,
                update,
                YEARLY_CODE_REPORT,
                admissions_df,
                ["year"],
                "coalesce(year, 0)",
            )
            submit(
                update.append,
                COUNTED_ADMISSIONS,
                admissions_df.select("admission_id"),
                Sorted(["admission_id"]),
            )

    return merge_idempotently(batch_df, output_dir, batch_name, merge_batch)
