import numpy as np
import pandas as pd
import pyarrow as pa

from cohortlens.arrays import from_matrix
from cohortlens.models.drift import compute_feature_drift, compute_drift_by_period
from cohortlens.models.encoding import FEATURES
from cohortlens.plans import inputs
from tests.builders import record
from tests.checks import assert_same_rows, load_encoded_students

BINNED_BY_VALUE = (*FEATURES[1:6], *FEATURES[-3:])


def _reference_psi(
    feature: str, training: np.ndarray, values: np.ndarray, baseline: np.ndarray
) -> float:
    sorted_training = np.sort(training.round(6))
    samples = (values.round(6), baseline.round(6))
    edges = sorted_training[
        [-(-k * len(sorted_training) // 10) - 1 for k in range(1, 10)]
    ]
    bins = (
        sample if feature in BINNED_BY_VALUE else np.searchsorted(edges, sample)
        for sample in samples
    )
    proportions = pd.concat(
        [pd.Series(bin_ids).value_counts(normalize=True) for bin_ids in bins], axis=1
    )
    actual, expected = proportions.fillna(0).clip(lower=0.0001).to_numpy().T
    return float((actual - expected) @ np.log(actual / expected))


def _reference_drift(
    source: str, feature: str, training: np.ndarray, values: np.ndarray
) -> dict:
    sorted_training = np.sort(training.round(6))
    observed = values.round(6)
    return {
        "source": source,
        "feature": feature,
        "n_rows": len(values),
        "training_mean": float(training.mean()),
        "source_mean": float(values.mean()),
        "n_outside": int(
            ((observed < sorted_training[0]) | (observed > sorted_training[-1])).sum()
        ),
        "psi": _reference_psi(feature, training, values, training),
    }


def test_feature_drift_matches_reference_implementation(spark, awkward_dir):
    training = load_encoded_students(awkward_dir)[0].to_numpy()
    matrices = {
        "same but for noise": training + 1e-9,
        "shifted": training[::3] * 1.5 - 1,
        "empty": training[:0],
    }
    sources = {
        name: spark.createDataFrame(pa.table({"features": from_matrix(matrix)}))
        for name, matrix in matrices.items()
    }
    expected = [
        _reference_drift(name, feature, training[:, i], matrix[:, i])
        for name, matrix in matrices.items()
        for i, feature in enumerate(FEATURES)
        if len(matrix)
    ]
    assert_same_rows(
        compute_feature_drift(
            inputs.load_training_features(spark, awkward_dir), sources
        ),
        expected,
    )
    assert [
        row["psi"] > 0 for row in expected if row["feature"] == "avg_attendance"
    ] == [False, True]


def test_monthly_drift_compares_against_training_and_previous_available_month(
    spark, awkward_dir
):
    training = load_encoded_students(awkward_dir)[0].to_numpy()
    months_by_source = {
        "early": {
            "2024-11": training[::2],
            "2025-02": training[::3] * 1.5 - 1,
            "2025-03": training[:5] + 9,
        },
        "late": {"2025-01": training[:1]},
    }
    sources, expected = {}, []
    for source, matrices in months_by_source.items():
        tables = [
            pa.table({"features": from_matrix(matrix), "month": [key] * len(matrix)})
            for key, matrix in matrices.items()
        ]
        sources[source] = spark.createDataFrame(pa.concat_tables(tables))
        for (month, matrix), previous_matrix in zip(
            matrices.items(), [None, *matrices.values()], strict=False
        ):
            for i, feature in enumerate(FEATURES):
                drift_args = (feature, training[:, i], matrix[:, i])
                psi_previous = (
                    None
                    if previous_matrix is None
                    else _reference_psi(*drift_args, previous_matrix[:, i])
                )
                expected.append(
                    _reference_drift(source, *drift_args)
                    | {"month": month, "psi_previous": psi_previous}
                )
    assert_same_rows(
        compute_drift_by_period(
            inputs.load_training_features(spark, awkward_dir), sources, "month"
        ),
        expected,
    )
