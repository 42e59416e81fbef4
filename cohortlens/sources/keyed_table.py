"""Upsert support for plain Parquet tables, using merge-on-read."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cohortlens.operators.latest import latest_per_key
from cohortlens.runtime import create_small_table
from cohortlens.sources.buckets import read_bucket_count, read_bucketed, write_bucketed
from cohortlens.sources.key_order import write_sorted_by_key
from cohortlens.sources.store import Store

# Marker files for versions that supersede earlier ones: a base snapshot, or a compaction of all deltas since it.
_WHOLE_TABLE = "_WHOLE_TABLE"
_ALL_CHANGES = "_ALL_CHANGES"

# Rewrite the base snapshot only once this fraction of its rows has changed.
_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null ``key``, stored as a base snapshot plus deltas.

    An upsert writes only its input rows, so its cost scales with the batch size rather than the
    table size. Once ``max_pending`` deltas accumulate, they are compacted into one to keep reads fast.
    Upserts are idempotent, and incomplete writes are never visible. Files are sorted
    by key, so a filter on the key can skip most of the data.
    """

    store: Store
    name: str
    schema: StructType
    key: Sequence[str]
    max_pending: int = 16

    def read(self) -> DataFrame:
        if not self.store.has(self.name):
            return create_small_table(self.store.spark, [], self.schema)
        delta_paths = self._changes()
        if not delta_paths:
            return self._whole_copy()
        unchanged_df = self._whole_copy().join(
            self._scan(*delta_paths), list(self.key), "left_anti"
        )
        return self._latest_changes(delta_paths).unionByName(unchanged_df)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the written rows."""
        if not self.store.has(self.name):
            return self.replace(df)
        written_df = self._write(df)
        delta_paths = self._changes()
        if len(delta_paths) >= self.max_pending:
            compacted_df = self._write(self._latest_changes(delta_paths), _ALL_CHANGES)
            if (
                compacted_df.count()
                >= _COMPACTION_THRESHOLD * self._whole_copy().count()
            ):
                self.replace(self.read(), self.n_buckets())
        return written_df

    def replace(self, df: DataFrame, n_buckets: int | None = None) -> DataFrame:
        """Overwrite the table with ``df``, optionally bucketed by the first key column, and return the written rows."""
        if not n_buckets:
            return self._write(df, _WHOLE_TABLE)
        with self.store.new_version(self.name, _WHOLE_TABLE) as path:
            write_bucketed(df.selectExpr(*self.schema.names), self.key, n_buckets, path)
        return self._scan(path)

    def n_buckets(self) -> int | None:
        return read_bucket_count(
            self.store.files, self.store.path(self.name, _WHOLE_TABLE)
        )

    def _write(self, df: DataFrame, marker: str | None = None) -> DataFrame:
        with self.store.new_version(self.name, marker) as path:
            write_sorted_by_key(df.selectExpr(*self.schema.names), self.key, path)
        return self._scan(path)

    def _scan(self, *paths: str) -> DataFrame:
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def _latest_changes(self, delta_paths: list[str]) -> DataFrame:
        if len(delta_paths) == 1:
            return self._scan(*delta_paths)
        delta_dfs = (
            self._scan(path).withColumn("_batch", lit(index))
            for index, path in enumerate(delta_paths)
        )
        return latest_per_key(
            reduce(DataFrame.unionByName, delta_dfs), self.key, ["_batch"]
        ).drop("_batch")

    def _whole_copy(self) -> DataFrame:
        return read_bucketed(
            self.store.spark,
            self.schema,
            self.key,
            self.store.path(self.name, _WHOLE_TABLE),
        )

    def _changes(self) -> list[str]:
        """Return the paths of the deltas to apply to the base snapshot, oldest first."""
        delta_paths: list[str] = []
        for path in self.store.versions(self.name):
            if self.store.is_marked(path, _WHOLE_TABLE):
                break
            delta_paths.insert(0, path)
            if self.store.is_marked(path, _ALL_CHANGES):
                break
        return delta_paths
