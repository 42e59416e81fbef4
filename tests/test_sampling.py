import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.models.sampling import allocate_class_quotas, stratified_split
from cohortlens.plans import exploration, inputs
from cohortlens.plans.exploration_sql import NUMERIC_VALUES
from tests.builders import past_student, table
from tests.checks import to_pandas_by_student, run_sql


@given(
    st.integers(0, 10**12),
    st.integers(1, 10**12),
    st.fractions(0, 1, max_denominator=100),
)
def test_quotas_sum_to_sample_size_and_are_proportional(
    n_retained, n_dropouts, fraction
):
    quotas = allocate_class_quotas({False: n_retained, True: n_dropouts}, fraction)
    sample_size = math.ceil(fraction * (n_retained + n_dropouts))
    assert sum(quotas.values()) == sample_size
    assert (
        abs(quotas[True] - Fraction(sample_size * n_dropouts, n_retained + n_dropouts))
        < 1
    )


def test_split_depends_on_seed_but_not_partitioning(spark, small_dir):
    students = inputs.load_training_students(spark, small_dir).select(
        "student_id", "dropped_out"
    )
    baseline = to_pandas_by_student(stratified_split(students))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    repartitioned = (
        inputs.load_training_students(other_session, small_dir)
        .select("student_id", "dropped_out")
        .repartition(5)
    )
    assert to_pandas_by_student(stratified_split(repartitioned)).equals(baseline)
    assert not to_pandas_by_student(stratified_split(students, seed=1)).equals(baseline)


@pytest.mark.parametrize("count", [0, 1, 7])
def test_split_handles_small_single_class_input(spark, count):
    split = stratified_split(
        table(spark, "past_students", [past_student(f"S{i}") for i in range(count)])
    )
    assert split.where("split = 'test'").count() == math.ceil(count / 5)


def test_scatter_sample_is_representative_of_each_outcome(spark, medium_dir):
    eligible_sql = "FROM past_students WHERE avg_attendance + avg_ia_score + dropped_out::INT IS NOT NULL"
    population = (
        run_sql(medium_dir, eligible_sql)
        .to_pandas()
        .set_index("student_id")
        .sort_index()
    )
    population["id_rank"] = range(len(population))
    sample = to_pandas_by_student(exploration.scatter_sample(spark, medium_dir))
    for outcome, group in population.groupby("dropped_out"):
        group_sample = sample[sample["dropped_out"] == outcome]
        assert group_sample.index.nunique() == len(group_sample) == 500
        assert (group_sample["group_size"] == len(group)).all() and group_sample[
            "weight"
        ].sum() == pytest.approx(len(group))
        assert group_sample["avg_attendance"].equals(
            group.loc[group_sample.index, "avg_attendance"]
        )
        for column in ("avg_attendance", "avg_ia_score", "id_rank"):
            mean_diff = (
                group.loc[group_sample.index, column].mean() - group[column].mean()
            )
            assert abs(mean_diff) < 4 * group[column].std() / math.sqrt(500)


def test_scatter_sample_keeps_all_rows_of_small_groups(spark, awkward_dir):
    sample = to_pandas_by_student(exploration.scatter_sample(spark, awkward_dir))
    assert (sample["weight"] == 1).all()
    assert (
        sample["group_size"]
        == sample.groupby("dropped_out")["weight"].transform("size")
    ).all()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_quartiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = dict(
        list(
            run_sql(data_dir, NUMERIC_VALUES)
            .to_pandas()
            .dropna()
            .groupby("column_name")["value"]
        )
    )
    estimates = exploration.approx_feature_quartiles(spark, data_dir).collect()
    assert len(estimates) == 17 * 3
    for name, quantile, n_values, estimate in estimates:
        assert n_values == len(columns[name])
        assert (columns[name] < estimate).sum() <= (quantile + 0.005) * n_values + 1
        assert (columns[name] <= estimate).sum() >= (quantile - 0.005) * n_values - 1
