"""Tests that KNN explanations deduplicate a student's blends (perturbed samples) before the neighbour search."""

import numpy as np
import pytest

from cohortlens import arrays
from cohortlens.neighbours.blends import Blends


@pytest.fixture
def blends():
    rng = np.random.default_rng(0)
    return Blends(
        rng.random((500, 6)) < 0.5,
        rng.integers(0, 3, (500, 6)).astype(float),
        rng.normal(size=(500, 2)),
    )


def test_deduplicates_blends_across_permutations(blends):
    student = np.ones(6)
    points = np.where(blends.known, student, blends.fill)
    unique_indices = np.unique(blends.originals(student))
    votes = np.sin(points @ np.arange(1, 7))
    assert len(unique_indices) == len(np.unique(points, axis=0)) < 250
    np.testing.assert_allclose(
        blends.total(student, unique_indices, votes[unique_indices]),
        votes @ blends.weights,
    )


def test_hash_collisions_do_not_merge_distinct_blends(blends, monkeypatch):
    monkeypatch.setattr(arrays, "_HASH_BASE", 0)
    points = np.where(blends.known, 1, blends.fill)
    assert np.array_equal(points[blends.originals(np.ones(6))], points)
