"""Exact, deterministic stratified splits and class weights. Rows need a unique ``student_id`` and a non-null label."""

import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from cohortlens.functions.sql import literal_list, lookup
from cohortlens.operators.frames import with_columns

SEED = 42
N_FOLDS = 5
TEST_FRACTION = Fraction(1, 5)
VALIDATION_FRACTION = Fraction(15, 100)

_MAX_BUCKET_BITS = 15


def allocate_class_quotas(
    class_sizes: Mapping[bool, int], fraction: Fraction
) -> dict[bool, int]:
    """Allocate ``fraction`` of all rows, rounded up, across the classes using the largest remainder method."""
    n_rows = sum(class_sizes.values())
    n_samples = math.ceil(fraction * n_rows)
    exact_quotas = {
        label: Fraction(n_samples * size, max(n_rows, 1))
        for label, size in class_sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


class StratifiedSplitter:
    """Ranks students within their class by a seeded hash of their id. ``sizes`` holds the row count per class.

    A window partitioned by class would run in only two tasks. Hashes are uniform, so their leading
    bits split each class into even buckets instead, which are ranked separately and offset by the
    cumulative bucket sizes. The ranks depend only on the students and the seed, not on the bucket count.
    """

    def __init__(self, students: DataFrame, seed: int = SEED):
        n_partitions = int(
            students.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucket_bits = min((2 * n_partitions).bit_length(), _MAX_BUCKET_BITS)
        hash_expr = f"shiftrightunsigned(xxhash64({seed}, student_id), 1)"
        bucketed_df = students.selectExpr(
            "*",
            f"int(shiftright({hash_expr}, {63 - bucket_bits})) * 2 + int(dropped_out) AS _bucket",
        )

        self.sizes: Counter[bool] = Counter()
        offsets = [0] * (2 << bucket_bits)
        for bucket, size in sorted(bucketed_df.groupBy("_bucket").count().collect()):
            label = bool(bucket % 2)
            offsets[bucket] = self.sizes[label]
            self.sizes[label] += size
        bucket_rank = f"row_number() OVER (PARTITION BY _bucket ORDER BY {hash_expr}, student_id) - 1L"
        self._ranked = bucketed_df.selectExpr(
            "*", f"{bucket_rank} + array({literal_list(offsets)})[_bucket] AS _rank"
        )

    def split(
        self, test_fraction: Fraction = TEST_FRACTION, n_folds: int = N_FOLDS
    ) -> DataFrame:
        """Add ``class_size`` and the stratified ``split``, ``fold`` and ``is_validation`` columns.

        ``split`` is test for ``test_fraction`` of the rows and train for the rest. Training rows are assigned
        round-robin to a zero-based ``fold``, and 15% of them are flagged ``is_validation`` for early stopping.
        """
        test_quotas = allocate_class_quotas(self.sizes, test_fraction)
        validation_quotas = allocate_class_quotas(
            {label: size - test_quotas[label] for label, size in self.sizes.items()},
            VALIDATION_FRACTION,
        )
        training_rank = f"(_rank - {lookup('dropped_out', test_quotas, 0)})"
        return self._ranked.selectExpr(
            "*",
            f"CAST({lookup('dropped_out', self.sizes, 0)} AS BIGINT) AS class_size",
            f"IF({training_rank} < 0, 'test', 'train') AS split",
            f"IF({training_rank} < 0, NULL, CAST({training_rank} % {n_folds} AS INT)) AS fold",
            f"{training_rank} >= 0 AND {training_rank} < {lookup('dropped_out', validation_quotas, 0)} AS is_validation",
        ).drop("_bucket", "_rank")


def stratified_split(
    students: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Shuffle and split in one step; see :meth:`StratifiedSplitter.split`."""
    return StratifiedSplitter(students, seed).split(test_fraction)


def compute_class_weights(class_sizes: Mapping[bool, int]) -> dict[bool, float]:
    """Return balanced row weights: non-empty classes get equal total weight, and all weights sum to the row count."""
    nonzero_sizes = {label: size for label, size in class_sizes.items() if size}
    return {
        label: sum(nonzero_sizes.values()) / (len(nonzero_sizes) * size)
        for label, size in nonzero_sizes.items()
    }


def with_class_weights(students: DataFrame) -> DataFrame:
    """Add ``class_size`` and the balanced ``weight``."""
    class_sizes = dict(students.groupBy("dropped_out").count().collect())
    return with_columns(
        students,
        class_size=f"CAST({lookup('dropped_out', class_sizes, 0)} AS BIGINT)",
        weight=lookup("dropped_out", compute_class_weights(class_sizes), 0.0),
    )
