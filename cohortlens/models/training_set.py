"""Labelled student data, split and partitioned once and shared by all models."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from cohortlens.arrays import to_matrix
from cohortlens.models.sampling import N_FOLDS, SEED, TEST_FRACTION, StratifiedSplitter
from cohortlens.models.scaling import Moments, Scaler, compute_group_moments
from cohortlens.runtime import cached, materialize

# Each fit is identified by its holdout: a cross-validation fold, or FINAL when only the test rows are held out.
FINAL = -1
ALL_FITS = (FINAL, *range(N_FOLDS))

# A block is the partition that one task processes. Small cohorts still get several blocks for parallelism.
MAX_BLOCK_ROWS = 200_000
MIN_BLOCK_ROWS = 500
PARALLEL_BLOCKS = 8

# Number of partial results that one task sums during tree aggregation.
FAN_IN = 32

Conclusion = TypeVar("Conclusion")


class Batch(NamedTuple):
    """A batch of training rows within a task, with standardized features in ``points``."""

    points: np.ndarray
    dropped_out: np.ndarray
    holdout: np.ndarray
    is_validation: np.ndarray


def get_block_count(n_rows: int) -> int:
    """Return the number of blocks for ``n_rows``. It is independent of the cluster, which keeps models reproducible."""
    return max(
        1,
        min(PARALLEL_BLOCKS, n_rows // MIN_BLOCK_ROWS),
        math.ceil(n_rows / MAX_BLOCK_ROWS),
    )


def repartition_into_blocks(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Repartition and sort rows by a hash of their unique ``key``, then checkpoint them.

    The partitions are balanced and deterministic, so fits that sample partitions or depend on
    row order produce the same model regardless of input file layout and cluster size.
    """
    shuffled_df = df.selectExpr("*", f"xxhash64('deal', {key}) AS _deal").repartition(
        n_blocks, "_deal"
    )
    return materialize(shuffled_df.sortWithinPartitions("_deal", key).drop("_deal"))


def _sum_block_results(totals: pa.Table) -> np.ndarray:
    """Sum block results in block order, so that floating-point rounding is deterministic."""
    return sum(
        np.frombuffer(total.as_buffer()) for total in totals.sort_by("block")["total"]
    )


def _merge_blocks(
    totals_df: DataFrame, serialize: Callable[[np.ndarray], bytes]
) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": group["parent"][:1],
                "total": [serialize(_sum_block_results(group))],
            }
        )

    return (
        totals_df.selectExpr("*", f"block DIV {FAN_IN} AS parent")
        .groupBy("parent")
        .applyInArrow(merge_group, totals_df.schema)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Split and partitioned training data, created by :func:`training_set`.

    ``rows`` contains all students with ``features``, ``split`` and ``holdout`` (the fold number,
    or ``FINAL`` for test rows). ``train`` is the cached subset used for fitting, and ``moments``
    holds its feature moments, keyed by fold and label.
    """

    rows: DataFrame
    train: DataFrame
    n_blocks: int
    moments: dict[tuple[int, bool], Moments]
    seed: int

    def moments_of(
        self, fit: int = FINAL, labels: Sequence[bool] = (False, True)
    ) -> Moments:
        """Return the pooled moments of a fit's training rows with the given labels."""
        return Moments.pooled(
            group
            for (fold, label), group in self.moments.items()
            if fold != fit and label in labels
        )

    def class_sizes(self, fit: int = FINAL) -> dict[bool, int]:
        return {label: self.moments_of(fit, [label]).count for label in (False, True)}

    @property
    def scaler(self) -> Scaler:
        """The scaler fitted on the training rows only."""
        return Scaler.of(self.moments_of())

    def sum_over_blocks(
        self,
        aggregate_fn: Callable[[Iterator[Batch]], np.ndarray],
        finalize_fn: Callable[[np.ndarray], Conclusion] = np.asarray,
    ) -> Conclusion:
        """Compute a fixed-size array per block with ``aggregate_fn`` and sum the flattened arrays, in one pass.

        Both the sum and ``finalize_fn`` run on the executors, so the driver receives only the final result.
        """
        scaler, n_blocks = self.scaler, self.n_blocks

        def serialize(total: np.ndarray, n_totals: int) -> bytes:
            return (
                total.tobytes()
                if n_totals > 1
                else cloudpickle.dumps(finalize_fn(total))
            )

        def to_training_batch(batch: pa.RecordBatch) -> Batch:
            columns = (
                batch[name].to_numpy(zero_copy_only=False) for name in Batch._fields[1:]
            )
            return Batch(scaler.model_input(to_matrix(batch["features"])), *columns)

        def aggregate_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = (
                aggregate_fn(to_training_batch(batch) for batch in batches)
                .astype(np.float64)
                .ravel()
            )
            yield pa.record_batch(
                {
                    "block": [TaskContext.get().partitionId()],
                    "total": [serialize(total, n_blocks)],
                }
            )

        totals_df, n_totals = (
            self.train.mapInArrow(aggregate_block, "block long, total binary"),
            n_blocks,
        )
        while n_totals > 1:
            n_totals = math.ceil(n_totals / FAN_IN)
            totals_df = _merge_blocks(totals_df, partial(serialize, n_totals=n_totals))
        (pickled_result,) = totals_df.toArrow()["total"].to_pylist()
        return cloudpickle.loads(pickled_result)


@contextmanager
def training_set(
    students: DataFrame, seed: int = SEED, test_share: Fraction = TEST_FRACTION
) -> Iterator[TrainingSet]:
    """Split and partition labelled students with ``features``. Training rows stay cached until the context exits."""
    splitter = StratifiedSplitter(students, seed)
    n_students = splitter.sizes.total()
    if n_students < 2:
        raise ValueError(
            f"Training needs at least two students without nulls, got {n_students}."
        )
    n_blocks = get_block_count(n_students)
    split_df = splitter.split(test_share).selectExpr(
        "*", f"coalesce(fold, {FINAL}) AS holdout"
    )
    partitioned_df = repartition_into_blocks(
        split_df.drop("class_size", "fold"), "student_id", n_blocks
    )
    with cached(
        partitioned_df.filter(f"holdout <> {FINAL}").select(
            "features", *Batch._fields[1:]
        )
    ) as train_df:
        yield TrainingSet(
            partitioned_df,
            train_df,
            n_blocks,
            compute_group_moments(train_df, ["holdout", "dropped_out"]),
            seed,
        )
