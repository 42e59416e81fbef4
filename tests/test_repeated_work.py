"""Model explanation and scoring of enrolled students avoid redundant predictions and shuffles."""

import numpy as np
import pytest

from cohortlens.explain.background import Background
from cohortlens.explain.sampled_shapley import _PermutationSampler
from cohortlens.operators import as_of
from cohortlens.operators.history import (
    get_current_semesters,
    get_partitioned_semesters,
    aggregate_student_features,
)
from cohortlens.plans import inputs
from tests.builders import profile, record, table, write_tables


def _count_shuffles(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_sampler_skips_prediction_when_feature_swap_leaves_input_unchanged():
    rng, batch_sizes = np.random.default_rng(0), []
    background_points, students = rng.integers(0, 2, (2, 5, 12)).astype(float)
    sampler = _PermutationSampler.plan(
        Background(None, np.ones(5), background_points, background_points),
        pairs=10,
        seed=0,
    )

    def predict(points):
        batch_sizes.append(len(points))
        return points @ 2.0 ** np.arange(12)

    assert np.array_equal(
        sampler.scores(students, predict), predict(sampler.probes(students))
    )
    assert batch_sizes[0] < 0.7 * batch_sizes[1]


@pytest.mark.parametrize("n_corrections", [0, 600])
def test_only_hot_key_records_are_shuffled_twice(spark, monkeypatch, n_corrections):
    monkeypatch.setattr(as_of, "BUSY_ROWS", 10)
    base_records = [record(n, f"S{n % 20}", 1 + n % 3, day=n % 7) for n in range(100)]
    corrections = [
        record(100 + n, "S0", 1 + n % 2, day=n % 50) for n in range(n_corrections)
    ]
    records_df = table(
        spark, "semester_records", base_records + base_records[:5] + corrections
    )
    semesters_df = get_partitioned_semesters(records_df, 4)
    assert _count_shuffles(semesters_df) == (2 if n_corrections else 1)
    assert sorted(semesters_df.collect()) == sorted(
        get_current_semesters(records_df).collect()
    )


def test_materialized_semesters_are_aggregated_without_shuffle(spark, tmp_path):
    records = [record(n, f"S{n % 20}", 1 + n % 3) for n in range(100)]
    data_dir = write_tables(
        tmp_path, student_profiles=[profile("S1")], semester_records=records
    )
    features_df = aggregate_student_features(
        inputs.materialize_semesters(spark, data_dir)
    )
    assert (
        _count_shuffles(features_df) == 0
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )
    assert sorted(features_df.collect()) == sorted(
        aggregate_student_features(inputs.semesters(spark, data_dir)).collect()
    )
