"""Run streaming queries that write to a store. Checkpoints are kept next to the output, so a rerun resumes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortlens.runtime import ROCKSDB_STATE_SETTINGS, session_settings
from cohortlens.sources.store import Store


@dataclass(frozen=True)
class Pace:
    """Micro-batch trigger settings. Without an ``interval``, such as ``"1 minute"``, the query stops once caught up."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    store: Store,
    name: str,
    trigger_config: Pace = AVAILABLE_NOW,
) -> None:
    """Run the query, calling ``process_batch`` with each micro-batch's new or updated rows and its batch id.

    The last batch may be replayed after a restart. ``process_batch`` must consume each batch
    fully and exactly once, because doing so commits the streaming state.
    State is stored in RocksDB unless the session configures another state store provider.
    """
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    with session_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        query = writer.option(
            "checkpointLocation", f"{store.root}/{name}_progress"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
