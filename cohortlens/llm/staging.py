"""Stage intermediate tables in shared storage to truncate lineage and survive executor loss.

Unlike a checkpoint, a Parquet table gives Spark accurate size statistics and supports column pruning.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortlens.runtime import new_scratch_path, session_settings

Stage = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_result_stage: ContextVar[Stage | None] = ContextVar("results_area", default=None)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are retained because the caller's result depends on them.

    ``path`` must not exist yet. If omitted, a new scratch path is used, which is deleted when the enclosing
    :func:`temporary_results` block, if any, exits.
    """
    stage = _result_stage.get()
    if stage and not path:
        return stage(df)
    return _write_and_read(df, path or new_scratch_path(df.sparkSession))


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materialises DataFrames under a temporary directory, which is deleted on exit."""
    root = new_scratch_path(spark)
    counter = itertools.count()
    try:
        yield lambda df: _write_and_read(df, f"{root}/{next(counter)}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(root)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables backing the results of operators called inside the block."""
    with staging_area(spark) as stage:
        reset_token = _result_stage.set(stage)
        try:
            yield
        finally:
            _result_stage.reset(reset_token)
