"""Spark session utilities for configuration, the shared scratch directory and concurrent actions."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Result = TypeVar("Result")

# Streaming queries retain every ID indefinitely, so their state must be on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Performance tuning only; these settings do not affect job results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, and generated code converting 25 fields can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# Number of active session_settings contexts using each (session, key) that they have set.
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "cohortlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that the user has already set on the session."""
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _setting_ref_counts[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[id(spark), key] -= 1
                if not _setting_ref_counts[id(spark), key]:
                    spark.conf.unset(key)


def runtime_filters(spark: SparkSession, n_keys: int) -> AbstractContextManager[None]:
    """Temporarily enable runtime Bloom filters for joins, sized for up to ``n_keys`` keys on the creation side.

    By default, Spark only injects them when joining a very small table to a very large one. The filter size is still
    capped by ``maxNumItems`` and ``maxNumBits`` under the same config prefix, which can be raised. An undersized
    filter only increases the false positive rate.
    """
    settings = {
        "creationSideThreshold": "1t",
        "applicationSideScanSizeThreshold": "0",
        "expectedNumItems": str(n_keys + 1),
        "numBits": str(8 * (n_keys + 1)),
    }
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    return session_settings(
        spark, {f"{prefix}.{name}": value for name, value in settings.items()}
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="cohortlens-")
    if (
        not checkpoint_dir
        or urlparse(shared_dir).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/cohortlens-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that their partitions survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning so that joins and aggregations on the key avoid a shuffle.

    AQE is disabled because checkpointing an adaptive plan loses its output partitioning.
    """
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_compressed(rows: DataFrame) -> pa.Table:
    """Like ``toArrow``, but compress batches sent to the driver. Meant for bounded data with many repeated values."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write(batch)
            yield pa.record_batch({"stream": [sink.getvalue().to_pybytes()]})

    streams = rows.mapInArrow(compress, "stream binary").toArrow()["stream"]
    tables = [pa.ipc.open_stream(stream.as_py()).read_all() for stream in streams]
    return (
        pa.concat_tables(tables)
        if tables
        else to_arrow_schema(rows.schema).empty_table()
    )


def create_small_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as metrics, that can be read without a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, so that one job's last tasks overlap with another's first."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
