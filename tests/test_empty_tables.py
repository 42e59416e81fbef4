"""Tests for empty input tables, as in a new deployment. Jobs must either succeed or fail with a clear error."""

import pytest

from cohortlens.catalog import JOBS
from cohortlens.schemas import INPUT_TABLES
from tests.builders import form, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_TABLES}
    )


def test_baseline_without_training_data_returns_null_tier(spark, tmp_path):
    data_dir = write_tables(tmp_path, past_students=[], form_submissions=[form(1)])
    assert [tuple(row) for row in JOBS["score_forms"](spark, data_dir).collect()] == [
        (1, None, None, None, None)
    ]
