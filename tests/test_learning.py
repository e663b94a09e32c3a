"""Tests that models are accurate on holdout data and that holdout rows do not leak into training."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from episift.codes.fields import FULL_WIDTH_FIELDS
from episift.codes.sql import coded
from episift.learning import queries
from episift.learning.birth_weight_model import predict_birth_weights
from episift.learning.case_mix import cluster_case_mix
from episift.learning.duplicate_matcher import match_pairs
from episift.learning.missing_operation import predict_operation_probabilities
from episift.learning.unusual_records import rank_unusual_episodes
from episift.sources.schemas import TABLES
from episift.sources.tables import read_table
from tests.support import assert_same_rows, make_episode, create_df, run_sql, tuples


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_matcher_outperforms_exact_key_baseline_on_holdout_pairs(spark, data_dir):
    sql = """
        SELECT count(*) FILTER (predicted <> same_episode) AS model,
            count(*) FILTER (same_key::INT <> same_episode) AS rule
        FROM (
            SELECT *, (a.patient_id, a.dob, a.epistart, a.epiend)
                IS NOT DISTINCT FROM (b.patient_id, b.dob, b.epistart, b.epiend) AS same_key
            FROM matched JOIN reviewed_pairs USING (pair_id)
            JOIN health_records a ON a.record_id = left_record_id
            JOIN health_records b ON b.record_id = right_record_id)
        WHERE is_holdout"""
    [error_counts] = run_sql(
        data_dir,
        sql,
        matched=queries.learn_duplicate_matcher(spark, data_dir).toArrow(),
    ).to_pylist()
    assert error_counts["model"] <= 0.5 * error_counts["rule"]


def test_matcher_ignores_pair_order_and_holdout_labels(spark, awkward_dir):
    pairs_df, records_df = (
        read_table(spark, awkward_dir, name)
        for name in ("reviewed_pairs", "health_records")
    )
    altered_df = pairs_df.selectExpr(
        "pair_id",
        "right_record_id AS left_record_id",
        "left_record_id AS right_record_id",
        "if(pair_id % 5 = 0, 1 - same_episode, same_episode) AS same_episode",
    )
    predictions = match_pairs(pairs_df, records_df).toArrow()
    assert_same_rows(match_pairs(altered_df, records_df), predictions)
    record_ids_sql = "(SELECT record_id FROM health_records)"
    valid_pairs_sql = f"FROM reviewed_pairs WHERE left_record_id IN {record_ids_sql} AND right_record_id IN {record_ids_sql}"
    assert predictions.num_rows == run_sql(awkward_dir, valid_pairs_sql).num_rows


@pytest.mark.parametrize("verdicts", [[None], [1], [0, 1]])
def test_matcher_handles_minimal_training_data(spark, verdicts):
    pairs_df = create_df(
        spark,
        TABLES["reviewed_pairs"],
        [(pair_id, 1, 1, label) for pair_id, label in enumerate(verdicts, 1)],
    )
    predictions_df = match_pairs(
        pairs_df, create_df(spark, TABLES["health_records"], [dict(record_id=1)])
    )
    assert [
        0.4 < probability < 1
        for (probability,) in tuples(predictions_df, "match_probability")
    ] == [True] * len(verdicts)


def test_birth_weight_prediction_interval_has_90_percent_holdout_coverage(
    spark, data_dir
):
    births = queries.learn_birth_weight_model(spark, data_dir).toArrow().to_pandas()
    assert (
        (0 < births.low_grams)
        & births.expected_grams.between(births.low_grams, births.high_grams)
    ).all()
    holdout = births[births.is_holdout]
    assert (
        0.84
        <= holdout.birweit.between(holdout.low_grams, holdout.high_grams).mean()
        <= 0.96
    )
    train_median = births[~births.is_holdout].birweit.median()
    assert (holdout.birweit - holdout.expected_grams).abs().mean() <= 0.75 * (
        holdout.birweit - train_median
    ).abs().mean()


def test_birth_weight_model_does_not_train_on_holdout_births(spark):
    schema = "source_row bigint, sexbaby int, gestat int, birweit int"
    for train_rows, expected in [([], 3400), ([(1, 1, 40, 3000)], 3000)]:
        predictions_df = predict_birth_weights(
            create_df(spark, schema, [*train_rows, (5, 1, 40, 6000)])
        ).where("is_holdout")
        assert tuples(predictions_df, "expected_grams") == [
            (pytest.approx(expected, rel=0.01),)
        ]


def test_operations_are_predicted_from_diagnoses(spark, data_dir):
    holdout = (
        queries.learn_missing_operation(spark, data_dir)
        .where("is_holdout")
        .toArrow()
        .to_pandas()
    )
    positive_scores, negative_scores = (
        holdout.operation_probability[holdout.has_operation == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.8


def test_operation_probabilities_ignore_holdout_labels_and_diagnosis_order(
    spark, awkward_dir
):
    episodes_df = read_table(spark, awkward_dir, "coded_episodes")
    altered_df = episodes_df.withColumnsRenamed(
        {"diag_01": "first", "diag_02": "diag_01"}
    ).withColumns(
        {
            "diag_02": F.col("first"),
            "oper_01": F.expr("if(episode_id % 5 = 0, 'ADDED', oper_01)"),
        }
    )
    before, after = (
        tuples(
            predict_operation_probabilities(df, FULL_WIDTH_FIELDS),
            "episode_id",
            "operation_probability",
        )
        for df in (episodes_df, altered_df)
    )
    assert before == after
    assert len(before) == episodes_df.count()
    assert all(0 < probability < 1 for _, probability in before)


def test_case_mix_clusters_converge_and_explain_variance(spark, data_dir):
    clusters = queries.learn_case_mix_groups(spark, data_dir).toArrow()
    sql = f"{coded('coded_episodes', 20, 24)} SELECT * FROM held LEFT JOIN found USING (episode_id)"
    episode_codes = run_sql(data_dir, sql, found=clusters).to_pandas()
    assert_clusters_converged(episode_codes)


def test_case_mix_gives_each_long_tail_code_its_own_dimension(spark):
    rng, rows = random.Random(1), []
    for episode_id in range(1200):
        code_group = rng.randrange(25)
        common_codes = [
            f"{code_group}.{code}" for code in rng.sample(range(4), rng.randrange(4))
        ]
        rows.append(
            (
                episode_id,
                *common_codes,
                *(
                    f"rare {episode_id}.{index}"
                    for index in range(4 - len(common_codes))
                ),
            )
        )
    episodes_df = create_df(
        spark, "episode_id long, a string, b string, c string, d string", rows
    )
    episode_codes_df = episodes_df.selectExpr(
        "episode_id", "explode(array(a, b, c, d)) AS code"
    )
    assert_clusters_converged(
        episode_codes_df.join(
            cluster_case_mix(episodes_df, list("abcd")), "episode_id"
        ).toPandas()
    )


def assert_clusters_converged(episode_codes):
    row_indices = pd.factorize(episode_codes.episode_id)[0]
    column_indices = pd.factorize(episode_codes.code)[0]
    features = np.zeros((row_indices.max() + 1, column_indices.max() + 1))
    features[row_indices, column_indices] = episode_codes.code_count**-0.5
    assert np.allclose((features**2).sum(axis=1), 1)

    assignments = episode_codes.groupby(row_indices).group_id.first().to_numpy()
    assert set(assignments) == set(range(20))
    centroids = np.stack(
        [features[assignments == cluster_id].mean(axis=0) for cluster_id in range(20)]
    )
    sq_distances = 1 - 2 * features @ centroids.T + (centroids**2).sum(axis=1)
    assigned_sq_distances = sq_distances[np.arange(len(assignments)), assignments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert assigned_sq_distances.mean() <= 0.94 * (
        1 - (features.mean(axis=0) ** 2).sum()
    )


def test_case_mix_with_fewer_code_sets_than_clusters(spark):
    rows = [(1, "a", "b"), (2, "b", "a"), (3, "c", "c"), (4, "", None)]
    assignments = tuples(
        cluster_case_mix(
            create_df(spark, "episode_id bigint, x string, y string", rows), ["x", "y"]
        )
    )
    assert [row[:2] for row in assignments] == [(1, 2), (2, 2), (3, 1)]
    assert assignments[0][2] == assignments[1][2] != assignments[2][2]


def test_implausible_durations_rank_in_top_one_percent(spark, data_dir):
    admission_date = date(2016, 5, 15)
    injected_anomalies = [
        make_episode(-1, birweit1="3000", epiend=admission_date + timedelta(3000)),
        make_episode(-2, birweit1="3000", dobbaby1=admission_date + timedelta(3000)),
        make_episode(-3, birweit1="3000", epiend=admission_date - timedelta(300)),
    ]
    episodes_df = read_table(spark, data_dir, "maternity_episodes")
    ranked_df = rank_unusual_episodes(
        episodes_df.union(create_df(spark, episodes_df.schema, injected_anomalies))
    )
    ranks = dict(tuples(ranked_df, "source_row", "unusual_rank"))
    assert max(ranks[-1], ranks[-2], ranks[-3]) <= len(ranks) / 100


def test_unusual_combination_of_common_values_ranks_first(spark):
    rng = random.Random(4)
    gestation_weeks = [rng.choice([28, 34, 40]) for _ in range(600)]
    typical_rows = [
        make_episode(index, gestat1=str(week), birweit1=str(200 * week - 4500))
        for index, week in enumerate(gestation_weeks)
    ]
    atypical_rows = [
        make_episode(-1, gestat1="28", birweit1="3500"),
        make_episode(-2, birweit1="100"),
        make_episode(-3, gestat1=None),
    ]
    ranked_rows = tuples(
        rank_unusual_episodes(
            create_df(spark, TABLES["maternity_episodes"], typical_rows + atypical_rows)
        ),
        *("unusual_rank", "source_row", "oddest_trait", "given_trait"),
    )
    assert ranked_rows[0][:2] == (1, -1)
    assert set(ranked_rows[0][2:]) == {"gestat1", "birweit1"}
    assert {row[1] for row in ranked_rows} == {-3, -1, *range(600)}
