"""Named queries about the codes in ``patient_records``, ``admission_records`` and ``coded_episodes``."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from episift.codes import (
    associations,
    catalog,
    counts,
    journeys,
    providers,
    trends,
    usage,
)
from episift.codes.fields import (
    BY_YEAR,
    FULL_WIDTH_FIELDS,
    PROVIDER_COLUMN,
    STANDARD_FIELDS,
)
from episift.operators.redeliveries import deduplicate_by_id
from episift.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_records")


def _read_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coded_episodes")


def _read_admissions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return deduplicate_by_id(
        read_table(spark, data_dir, "admission_records").select(
            "admission_id", "admission_date", *columns
        )
    )


def code_frequency_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's occurrences, records and distinct frequency by provider-year, provider, year and overall."""
    base_counts = counts.compute_code_usage(
        _records(spark, data_dir), STANDARD_FIELDS.all, BY_YEAR.columns
    )
    return counts.roll_up_all_grains(
        base_counts, BY_YEAR, ["code"], ["occurrences", "records", "frequency"]
    )


def colocated_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count code pairs that occur in the same record by provider-year, provider, year and overall."""
    base_counts = counts.count_colocated_pairs(
        _records(spark, data_dir), STANDARD_FIELDS.all, BY_YEAR.columns
    )
    return counts.expand_pair_directions(
        counts.roll_up_all_grains(
            base_counts, BY_YEAR, counts.PAIR_COLUMNS, counts.DIRECTIONS
        )
    )


def sparseness_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count full-width episodes by number of populated diagnosis, operation and total fields, at all four grains."""
    field_groups = FULL_WIDTH_FIELDS.by_kind | {"both": FULL_WIDTH_FIELDS.all}
    base_counts = counts.compute_sparseness(
        _read_episodes(spark, data_dir), field_groups, BY_YEAR.columns
    )
    rolled_up = counts.roll_up_all_grains(
        base_counts, BY_YEAR, ["field_group", "num_filled"], ["frequency"]
    )
    return rolled_up.select(
        "field_group", "grain", *BY_YEAR.columns, "num_filled", "frequency"
    )


def code_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count codes per calendar month and ISO week, without splitting weeks at year boundaries."""
    return trends.count_by_period(
        _read_admissions(spark, data_dir, PROVIDER_COLUMN, *STANDARD_FIELDS.all),
        STANDARD_FIELDS.all,
    )


def weekly_code_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses per week and flag spikes relative to the previous eight weeks."""
    return trends.detect_weekly_spikes(
        _read_admissions(spark, data_dir, *STANDARD_FIELDS.diagnoses),
        STANDARD_FIELDS.diagnoses,
    )


def code_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each code's usage with the previous year, flagging codes that are new or no longer used."""
    return trends.compute_year_over_year(_records(spark, data_dir), STANDARD_FIELDS.all)


def code_pair_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend in each code pair's co-occurrence rate."""
    return trends.compute_pair_trends(_records(spark, data_dir), STANDARD_FIELDS.all)


def coding_phrase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and distinct providers that use each full code sequence."""
    return usage.count_code_sequences(_records(spark, data_dir), STANDARD_FIELDS.all)


def code_slot_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fill rates, values after a gap and repeated codes per provider for each of the 44 code fields."""
    return usage.compute_field_fill_rates(
        _read_episodes(spark, data_dir), FULL_WIDTH_FIELDS
    )


def area_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute code usage per 1,000 records by administrative area and year."""
    provider_areas = read_table(spark, data_dir, "providers")
    return usage.compute_rates_by_area(
        _records(spark, data_dir), STANDARD_FIELDS.all, provider_areas
    )


def top_codes_per_provider_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten diagnoses and top ten operations per provider and year."""
    return usage.get_top_codes(
        _records(spark, data_dir), STANDARD_FIELDS, BY_YEAR.columns
    )


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients for each code, per year and overall."""
    return usage.estimate_patients_per_code(
        _records(spark, data_dir), STANDARD_FIELDS.all
    )


def invalid_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's blank, misspelt, unknown, misplaced and retired codes."""
    code_catalog = read_table(spark, data_dir, "code_catalog")
    return catalog.find_invalid_codes(
        _records(spark, data_dir), STANDARD_FIELDS, code_catalog
    )


def code_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly code counts to categories, groups and chapters."""
    code_catalog = read_table(spark, data_dir, "code_catalog")
    return catalog.roll_up_hierarchy(
        _records(spark, data_dir), STANDARD_FIELDS.all, code_catalog
    )


def provider_code_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's observed code counts with those expected from its yearly volumes."""
    return providers.find_code_outliers(_records(spark, data_dir), STANDARD_FIELDS.all)


def provider_coding_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise coding similarity between providers to identify comparable peers."""
    return providers.compute_coding_similarity(
        _records(spark, data_dir), STANDARD_FIELDS.all
    )


def provider_coding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each provider's code distribution."""
    return providers.compute_coding_drift(
        _records(spark, data_dir), STANDARD_FIELDS.all
    )


def provider_delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery latency and redelivery counts for each provider's admissions."""
    return providers.compute_delivery_timeliness(
        read_table(spark, data_dir, "admission_records")
    )


def top_companion_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring codes for each code in full-width episodes."""
    return associations.get_top_cooccurring_codes(
        _read_episodes(spark, data_dir), FULL_WIDTH_FIELDS.all
    )


def diagnosis_operation_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confidence and lift of each operation given each diagnosis."""
    return associations.compute_diagnosis_operation_lift(
        _read_episodes(spark, data_dir), FULL_WIDTH_FIELDS
    )


def frequent_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four codes that occur in at least five episodes and have at least 0.1% support."""
    episodes = _read_episodes(spark, data_dir)
    return associations.find_frequent_code_sets(
        episodes, FULL_WIDTH_FIELDS.all, Fraction(1, 1000), min_episodes=5
    )


def approx_frequent_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code pairs that occur in at least 0.2% of episodes, pruning infrequent codes before counting pairs.

    An infrequent code cannot be part of a frequent pair, so pruning does not affect accuracy.
    """
    episodes = _read_episodes(spark, data_dir)
    pairs = associations.find_frequent_code_sets(
        episodes, FULL_WIDTH_FIELDS.all, Fraction(1, 500), max_size=2
    )
    return pairs.drop("set_size").toDF("code", "other_code", "approx_episodes")


def code_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of strongly co-occurring codes."""
    return associations.find_network_components(
        _records(spark, data_dir), STANDARD_FIELDS.all
    )


def code_network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the full weighted code co-occurrence graph."""
    return associations.detect_network_communities(
        _read_episodes(spark, data_dir), FULL_WIDTH_FIELDS.all
    )


def code_succession_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean interval of code transitions between a patient's consecutive visits."""
    return journeys.count_code_transitions(
        read_table(spark, data_dir, "admission_records"), STANDARD_FIELDS.all
    )
