"""Append-only tables with exactly-once writes for streaming micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortlens.runtime import create_small_table
from cohortlens.sources.store import Store


@dataclass(frozen=True)
class AppendOnlyTable:
    """An output table that stores each batch as a new version and is read as the union of all versions."""

    store: Store
    name: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch, skipping it if ``batch_id`` matches the most recently committed batch."""
        batch_marker = None if batch_id is None else f"_BATCH_{batch_id}"
        if (
            batch_marker
            and self.store.has(self.name)
            and self.store.is_marked(self.store.path(self.name), batch_marker)
        ):
            return
        with self.store.new_version(self.name, batch_marker) as version_dir:
            df.selectExpr(*self.schema.names).write.parquet(version_dir)

    def read(self) -> DataFrame:
        spark = self.store.spark
        version_dirs = list(self.store.versions(self.name))
        return (
            spark.read.schema(self.schema).parquet(*version_dirs)
            if version_dirs
            else create_small_table(spark, [], self.schema)
        )
