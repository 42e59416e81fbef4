"""Exact Shapley values for a decision tree, using path-dependent TreeSHAP (Lundberg et al., 2020).

A leaf's contribution depends only on which features satisfy the split conditions on its path.
A path has at most eight features, so each leaf's contributions are precomputed in a lookup
table (Yang, 2021), and explaining a student takes one lookup per leaf.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from cohortlens.arrays import to_matrix, from_matrix
from cohortlens.models.tree import DecisionTree, PathCondition


class _LeafTable(NamedTuple):
    """The features on a leaf's path, their bounds, and their contributions per bitmask of satisfied bounds."""

    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    contributions: np.ndarray


def _build_leaf_table(path: Sequence[PathCondition], probability: float) -> _LeafTable:
    features = sorted({split.feature for split in path})
    feature_splits = [
        [split for split in path if split.feature == feature] for feature in features
    ]
    lower = [
        max(
            (split.threshold for split in splits if not split.goes_left),
            default=-np.inf,
        )
        for splits in feature_splits
    ]
    upper = [
        min((split.threshold for split in splits if split.goes_left), default=np.inf)
        for splits in feature_splits
    ]

    # The fraction reaching the leaf is 1 or 0 for a feature in the coalition, else its share of the training weight.
    cover = np.array(
        [math.prod(split.share for split in splits) for splits in feature_splits]
    )
    satisfied = (np.arange(2 ** len(features))[:, None] >> np.arange(len(features))) & 1
    # A Shapley value is the marginal contribution with every other feature included with probability q, integrated
    # over q (Owen, 1972). The integrand is a polynomial here, so Gauss-Legendre quadrature is exact.
    nodes, weights = np.polynomial.legendre.leggauss(len(features) // 2 + 1)
    expected = cover + (satisfied - cover) * ((nodes + 1) / 2)[:, None, None]
    product_of_others = expected.prod(axis=2, keepdims=True) / expected
    contributions = (
        probability
        * (satisfied - cover)
        * np.tensordot(weights / 2, product_of_others, axes=1)
    )
    return _LeafTable(
        np.array(features), np.array(lower), np.array(upper), contributions.T.copy()
    )


def explain_tree(df: DataFrame, tree: DecisionTree) -> DataFrame:
    """Add ``probability``, ``phi`` and ``base_value`` to a DataFrame with a ``features`` column."""
    leaf_tables = [
        _build_leaf_table(path, tree.nodes[leaf].probability)
        for leaf, path in tree.paths()
        if path
    ]

    @arrow_udf("array<double>")
    def shapley_udf(features: pa.Array) -> pa.Array:
        columns = to_matrix(features).T.copy()
        phi = np.zeros_like(columns)
        for leaf in leaf_tables:
            values = columns[leaf.features]
            satisfied = (values > leaf.above[:, None]) & (values <= leaf.up_to[:, None])
            phi[leaf.features] += leaf.contributions[
                :, (1 << np.arange(len(values))) @ satisfied
            ]
        return from_matrix(phi.T)

    new_columns = {
        "phi": shapley_udf("features"),
        "base_value": lit(tree.expected_probability),
    }
    return tree.score(df).withColumns(new_columns)
