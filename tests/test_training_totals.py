"""Tests that the data collected to the driver per training pass does not grow with the cohort size."""

import numpy as np
import pytest

from cohortlens.models import knn, network, svm
from cohortlens.models import training_set as layout
from cohortlens.models.encoding import select_training_rows
from cohortlens.models.training_set import ALL_FITS, Batch, training_set
from cohortlens.runtime import collect_compressed
from tests.builders import random_past_students, table
from tests.memory import measure_peak_memory


@pytest.mark.parametrize("n_blocks", [2, 12])
def test_sum_over_blocks_collects_one_row_for_any_block_count(
    spark, monkeypatch, n_blocks
):
    monkeypatch.setattr(layout, "MAX_BLOCK_ROWS", 120 // n_blocks)
    with training_set(
        select_training_rows(table(spark, "past_students", random_past_students(120)))
    ) as training:
        arrow_tables = []
        original_to_arrow = type(training.train).toArrow

        def spy_to_arrow(df):
            arrow_tables.append(original_to_arrow(df))
            return arrow_tables[-1]

        monkeypatch.setattr(type(training.train), "toArrow", spy_to_arrow)
        total = training.sum_over_blocks(
            lambda batches: np.array([sum(len(batch.points) for batch in batches), 1])
        )
    assert list(total) == [96, n_blocks] and [
        len(arrow_table) for arrow_table in arrow_tables
    ] == [1]


def test_packed_triangles_unpack_to_full_hessians():
    points = np.random.default_rng(0).normal(size=(40, 3))
    batch = Batch(points, points[:, 0] > 0, np.arange(40) % 5, np.zeros(40, bool))
    problem = svm._PrimalProblem(points[:4], 0.5, np.ones((len(ALL_FITS), 2)))
    terms = problem.loss_terms(iter([batch]), np.zeros((len(ALL_FITS), 5)), width=2.0)
    assert len(terms) == len(ALL_FITS) * (1 + 5 + 15)
    for fit, hessian in zip(
        ALL_FITS,
        svm._unpack_symmetric_matrices(terms[len(ALL_FITS) * 6 :], 5),
        strict=True,
    ):
        design = problem.design(batch)[batch.holdout != fit]
        np.testing.assert_allclose(hessian, design.T @ design / 4)


def test_svm_pass_does_not_materialize_full_batch_kernel_matrix():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20_000, 3))
    coefficients = rng.normal(size=(len(ALL_FITS), 65))
    batch = Batch(
        points,
        points[:, 0] > 0,
        np.arange(len(points)) % 5,
        np.zeros(len(points), bool),
    )
    small_batches = [
        Batch(*(column[start::20] for column in batch)) for start in range(20)
    ]
    problem = svm._PrimalProblem(points[:64], 0.5, np.ones((len(ALL_FITS), 2)))
    for pass_fn, args in (
        (problem.loss_terms, (coefficients, 2.0)),
        (problem.held_out_margins, (coefficients,)),
    ):
        total, peak_bytes = measure_peak_memory(pass_fn, iter([batch]), *args)
        np.testing.assert_allclose(total, pass_fn(iter(small_batches), *args))
        assert peak_bytes < problem.design(batch).nbytes


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver."""
    dataframe_cls = type(spark.range(0))
    sizes = []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        arrow_table = original_to_arrow(df)
        sizes.append(arrow_table.nbytes)
        return arrow_table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return sizes


@pytest.mark.parametrize("n_blocks", [1, 5])
def test_sum_over_blocks_applies_finalizer_once_to_global_sum(
    spark, monkeypatch, n_blocks
):
    monkeypatch.setattr(layout, "MAX_BLOCK_ROWS", 120 // n_blocks)
    monkeypatch.setattr(layout, "FAN_IN", 2)
    with training_set(
        select_training_rows(table(spark, "past_students", random_past_students(120)))
    ) as training:
        squares = training.sum_over_blocks(
            lambda batches: np.array(
                [[sum(len(batch.points) for batch in batches)], [1]]
            ),
            np.square,
        )
    assert list(squares) == [96**2, n_blocks**2]


def test_svm_hessians_are_not_collected_to_driver(spark, collected_bytes):
    with training_set(
        select_training_rows(table(spark, "past_students", random_past_students(120)))
    ) as training:
        svm.RbfSvm.fit(training)
    assert (
        len(collected_bytes) > len(svm.CORNER_WIDTHS) and sum(collected_bytes) < 250_000
    )


def test_network_pass_collects_only_mean_state_as_float32(spark, collected_bytes):
    with training_set(
        select_training_rows(table(spark, "past_students", random_past_students(120)))
    ) as training:
        model = network.NeuralNetwork.fit(training)
    state_bytes = 3 * model.weights.astype(np.float32).nbytes
    assert state_bytes < max(collected_bytes) < state_bytes + 1000


@pytest.mark.parametrize("n_rows", [0, 3, 25_000])
def test_collect_compressed_matches_to_arrow(spark, n_rows):
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        "nullif(string(id), '1') AS id", "array(id / 7, 0D) AS point"
    )
    assert collect_compressed(df).to_pylist() == df.toArrow().to_pylist()


def test_knn_index_sample_is_collected_compressed(spark, collected_bytes):
    features_expr = "transform(sequence(1, 24), slot -> double(pmod(xxhash64(id, slot), 5))) AS features"
    students_df = spark.range(32_000).selectExpr(
        "string(id) AS student_id", "id % 2 = 0 AS dropped_out", features_expr
    )
    index = knn.NearestNeighbours.fit_rows(students_df).index
    sample_bytes = 2000 * 24 * 8
    assert (
        index.candidates.count() == 32_000 and max(collected_bytes) < sample_bytes / 2
    )
