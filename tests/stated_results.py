"""Reference SQL for each query whose result can be expressed in SQL."""

from episift.codes import queries as code_queries
from episift.codes import sql as code_sql
from episift.duplicates import queries as duplicate_queries
from episift.duplicates import sql as duplicate_sql
from episift.maternity import queries as maternity_queries
from episift.maternity import sql as maternity_sql
from episift.plans import queries as job_queries
from episift.plans import sql as job_sql
from episift.streaming import queries as stream_queries
from episift.streaming import sql as stream_sql

REFERENCE_SQL_BY_QUERY = {
    job_queries.code_reports_incremental_merge: job_sql.MERGED_CODE_REPORT,
    job_queries.load_patient_csv: job_sql.LOADED_PATIENTS,
    job_queries.load_admission_csv: job_sql.LOADED_ADMISSIONS,
    job_queries.load_maternity_csv: job_sql.LOADED_MATERNITY,
    job_queries.csv_rejected_lines: job_sql.REJECTED_LINES,
    duplicate_queries.raw_key_violations: duplicate_sql.KEY_VIOLATIONS,
    duplicate_queries.verify_keep_strategies: duplicate_sql.STRATEGY_CHECKS,
    duplicate_queries.keep_single_most_filled: duplicate_sql.COMPLETENESS_RANKS,
    duplicate_queries.keep_most_plausible_duplicate: duplicate_sql.MOST_PLAUSIBLE_DUPLICATES,
    duplicate_queries.duplicate_field_conflicts: duplicate_sql.FIELD_CONFLICTS,
    duplicate_queries.dedup_effect_on_code_counts: duplicate_sql.CODE_COUNTS_BY_STRATEGY,
    duplicate_queries.too_soon_repeat_episodes: duplicate_sql.PREMATURE_REPEATS,
    duplicate_queries.overlapping_episode_groups: duplicate_sql.CONTINUOUS_STAYS,
    duplicate_queries.near_duplicate_pairs: duplicate_sql.NEAR_PAIRS,
    duplicate_queries.near_duplicate_clusters: duplicate_sql.NEAR_CLUSTERS,
    maternity_queries.maternity_duplicate_flags: maternity_sql.DUPLICATE_FLAGS,
    maternity_queries.maternity_cast_failures: maternity_sql.CAST_FAILURES,
    maternity_queries.maternity_field_completeness: maternity_sql.FIELD_COMPLETENESS,
    maternity_queries.dq_field_checks: maternity_sql.FIELD_SCORES,
    maternity_queries.dq_baby_checks: maternity_sql.BABY_SCORES,
    maternity_queries.dq_slot_aware_baby_checks: maternity_sql.SLOT_AWARE_BABY_SCORES,
    maternity_queries.dq_birth_weight_plausibility: maternity_sql.BIRTH_WEIGHT_SCORES,
    maternity_queries.dq_birth_weight_limit_lookup: maternity_sql.CHARTED_WEIGHT_SCORES,
    maternity_queries.dq_site_rule_checks: maternity_sql.SITE_RULE_SCORES,
    maternity_queries.dq_inter_record_checks: maternity_sql.INTER_RECORD_SCORES,
    maternity_queries.dq_birth_interval_kept_only: maternity_sql.DEDUPLICATED_INTERVALS,
    maternity_queries.dq_weighted_scores: maternity_sql.WEIGHTED_SCORES,
    maternity_queries.dq_yearly_check_weights: maternity_sql.YEARLY_FACTORS,
    maternity_queries.dq_weight_scheme_comparison: maternity_sql.SCHEME_RANKS,
    maternity_queries.dq_check_score_distribution: maternity_sql.SCORE_DISTRIBUTION,
    maternity_queries.dq_provider_league_table: maternity_sql.LEAGUE_TABLE,
    maternity_queries.dq_provider_weak_checks: maternity_sql.WEAK_CHECKS,
    maternity_queries.dq_worst_records: maternity_sql.WORST_RECORDS,
    maternity_queries.provider_scorecard: maternity_sql.SCORECARD,
    maternity_queries.dq_best_scoring_duplicate: maternity_sql.BEST_SCORING_DUPLICATES,
    maternity_queries.dq_mother_consistency: maternity_sql.MOTHER_CONSISTENCY,
    maternity_queries.ethnic_code_crosswalk: maternity_sql.ETHNIC_CROSSWALK,
    maternity_queries.birth_weight_trimmed_limits: maternity_sql.TRIMMED_WEIGHT_LIMITS,
    code_queries.code_frequency_all_levels: code_sql.CODE_USAGE_AT_ALL_GRAINS,
    code_queries.colocated_all_levels: code_sql.COLOCATED_AT_ALL_GRAINS,
    code_queries.sparseness_all_levels: code_sql.SPARSENESS_AT_ALL_GRAINS,
    code_queries.code_counts_by_period: code_sql.COUNTS_BY_PERIOD,
    code_queries.weekly_code_spikes: code_sql.WEEKLY_SPIKES,
    code_queries.code_year_over_year: code_sql.YEAR_OVER_YEAR,
    code_queries.code_pair_trends: code_sql.PAIR_TRENDS,
    code_queries.coding_phrase_frequency: code_sql.CODE_SEQUENCE_FREQUENCY,
    code_queries.code_slot_fill_rates: code_sql.FIELD_FILL_RATES,
    code_queries.area_code_frequency: code_sql.RATES_BY_AREA,
    code_queries.top_codes_per_provider_year: code_sql.TOP_CODES,
    code_queries.invalid_code_report: code_sql.INVALID_CODES,
    code_queries.code_hierarchy_rollup: code_sql.HIERARCHY_ROLLUP,
    code_queries.provider_code_outliers: code_sql.PROVIDER_OUTLIERS,
    code_queries.provider_coding_similarity: code_sql.PROVIDER_SIMILARITY,
    code_queries.provider_coding_drift: code_sql.PROVIDER_DRIFT,
    code_queries.top_companion_codes: code_sql.TOP_COOCCURRING_CODES,
    code_queries.diagnosis_operation_association: code_sql.DIAGNOSIS_OPERATION_LIFT,
    code_queries.frequent_code_sets: code_sql.FREQUENT_SETS,
    code_queries.approx_frequent_code_pairs: code_sql.COMMON_PAIRS,
    code_queries.code_network_components: code_sql.NETWORK_COMPONENTS,
    stream_queries.stream_csv_intake: stream_sql.FILE_RECEIPTS,
    stream_queries.stream_weekly_code_counts: stream_sql.WEEKLY_CODE_COUNTS,
    stream_queries.stream_colocated_counts: stream_sql.YEARLY_COLOCATED_COUNTS,
    stream_queries.stream_weekly_sparseness: stream_sql.WEEKLY_COMPLETENESS,
    stream_queries.stream_duplicate_families: stream_sql.DUPLICATE_GROUP_SUMMARIES,
    stream_queries.stream_record_checks: stream_sql.ROUTED_EPISODES,
    stream_queries.stream_birth_interval_alerts: stream_sql.BIRTH_INTERVAL_ALERTS,
    duplicate_queries.dedup_merged_records: duplicate_sql.MERGED_DUPLICATES,
    maternity_queries.dq_cross_field_checks: maternity_sql.CROSS_FIELD_SCORES,
    maternity_queries.dq_refined_scores: maternity_sql.REFINED_SCORES,
    maternity_queries.birth_weight_rounding: maternity_sql.WEIGHT_ROUNDING,
    code_queries.provider_delivery_timeliness: code_sql.DELIVERY_TIMELINESS,
    duplicate_queries.duplicate_key_comparison: duplicate_sql.KEY_COMPARISON,
    code_queries.code_succession_counts: code_sql.CODE_TRANSITIONS,
    job_queries.live_birth_register_job: maternity_sql.DELIVERIES,
    job_queries.small_count_suppression_job: code_sql.SUPPRESSED_COUNTS,
    duplicate_queries.dedup_collated_families: duplicate_sql.DUPLICATE_GROUPS_COLLATED,
}
