"""Assertion helpers and single-node reference implementations for validating Spark results."""

import math
from collections.abc import Callable, Iterable
from itertools import combinations
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortlens.models.encoding import FEATURES
from cohortlens.plans.preparation_sql import ENCODE_FEATURES


def collect_rows(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def evaluate(
    spark: SparkSession, expression: str, schema: str, inputs: Iterable[tuple]
) -> list[Any]:
    """Evaluate a SQL expression on each input row."""
    return [
        row[0]
        for row in spark.createDataFrame(list(inputs), schema)
        .selectExpr(expression)
        .collect()
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: pa.Table | list[dict]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""

    def sort_rows(rows: list[dict]) -> list[dict]:
        def sort_key(row: dict) -> tuple:
            values = [row[name] for name in sorted(row)]
            return [repr(v) for v in values if not isinstance(v, float)], [
                v for v in values if isinstance(v, float)
            ]

        return sorted(rows, key=sort_key)

    actual = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = sort_rows(
        expected.to_pylist() if isinstance(expected, pa.Table) else expected
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == {
                k: pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for k, v in expected_row.items()
            }


def load_encoded_students(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return the features and labels of past students with complete data, indexed and sorted by student ID."""
    students = (
        run_sql(data_dir, ENCODE_FEATURES)
        .to_pandas()
        .set_index("student_id")
        .sort_index()
    )
    return students[list(FEATURES)], students["label"] == 1


def to_pandas_by_student(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("student_id").sort_index()


def z_scores(
    features: pd.DataFrame | np.ndarray, train_features: pd.DataFrame
) -> np.ndarray:
    scale = np.where(train_features.nunique() > 1, train_features.std(ddof=0), 1)
    return (np.asarray(features) - train_features.mean().to_numpy()) / scale


def fit_reference_naive_bayes(
    features: np.ndarray, labels: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit Gaussian naive Bayes and return a function that computes the posterior dropout probability."""

    def log_joint(queries: np.ndarray, class_samples: np.ndarray) -> np.ndarray:
        variance = class_samples.var(axis=0) + 1e-9
        return (
            math.log(len(class_samples))
            - (
                (queries - class_samples.mean(axis=0)) ** 2 / variance
                + np.log(variance)
            ).sum(1)
            / 2
        )

    def posterior(queries: np.ndarray) -> np.ndarray:
        return (
            1
            + np.tanh(
                (
                    log_joint(queries, features[labels])
                    - log_joint(queries, features[~labels])
                )
                / 2
            )
        ) / 2

    return posterior


def pairwise_auc(labels: Iterable[bool], scores: Iterable[float]) -> float:
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    return float(np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def f1(labels: Iterable[bool], predicted: Iterable[bool]) -> float:
    labels = np.array(labels)
    predicted = np.array(predicted)
    return 2 * (labels & predicted).sum() / max(labels.sum() + predicted.sum(), 1)


def exact_shapley(
    value_fn: Callable[[frozenset[int]], float], players: Iterable[int]
) -> np.ndarray:
    """Compute exact Shapley values by enumerating every coalition of ``players``; other features get 0."""
    players = frozenset(players)
    coalition_values = {
        frozenset(s): value_fn(frozenset(s))
        for n in range(len(players) + 1)
        for s in combinations(players, n)
    }
    contributions = np.zeros(len(FEATURES))
    for coalition, value in coalition_values.items():
        for player in players - coalition:
            contributions[player] += (
                coalition_values[coalition | {player}] - value
            ) / math.comb(len(players) - 1, len(coalition))
    return contributions / len(players)
