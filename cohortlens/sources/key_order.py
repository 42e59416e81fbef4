"""Key-sorted Parquet files, so that lookups for a small batch read only the pages containing its keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from cohortlens.functions.sql import literal_list
from cohortlens.runtime import new_scratch_path

# A batch with more keys than this reads most pages anyway, so it is joined to the full table instead.
MAX_LISTED_KEYS = 5000

_PAGE_ROWS = 2000


def lookup_options(column: str) -> dict[str, str | int]:
    """Return Parquet write options for point lookups in files sorted by ``column``.

    The Bloom filter rules out most missing keys, and the page index then narrows a lookup to one small page.
    """
    return {
        "parquet.block.size": 16 * 2**20,
        "parquet.page.row.count.limit": _PAGE_ROWS,
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{column}": 10,
    }


def write_sorted_by_key(
    df: DataFrame, key_columns: Sequence[str], path: str
) -> DataFrame:
    """Write key-sorted files with small pages to enable page skipping, and return the written data."""
    df.sortWithinPartitions(*key_columns).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class BatchKeys:
    """The distinct ``keys`` of a batch, plus an ``IN`` predicate (``condition``) if there are few enough of them."""

    keys: DataFrame
    condition: str | None

    @classmethod
    def in_rows(cls, batch_df: DataFrame, column: str) -> Self:
        keys_df = batch_df.select(column).distinct()
        key_values = [key for (key,) in keys_df.take(MAX_LISTED_KEYS + 1)]
        return cls(
            keys_df,
            (
                f"{column} IN ({literal_list(key_values or [None])})"
                if len(key_values) <= MAX_LISTED_KEYS
                else None
            ),
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Prune ``df`` to a superset of the matching rows. Unlike a join, the filter is pushed down to the scan."""
        return df.filter(self.condition) if self.condition else df

    def exactly(self, df: DataFrame) -> DataFrame:
        return (
            self.near(df)
            if self.condition
            else df.join(self.keys, self.keys.columns, "left_semi")
        )


class CachedLookup:
    """Serves repeated batch lookups against a table of unknown layout, always reflecting its current files.

    Building a key-sorted copy costs more than one scan, so it is deferred until the same files are read again.
    """

    def __init__(self, read_table: Callable[[], DataFrame], column: str):
        self._read, self._column = read_table, column
        self._files: set[str] | None = None
        self._copy: DataFrame | None = None

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the table rows whose key appears in ``batch_df``."""
        table_df = self._read()
        input_files = set(table_df.inputFiles())
        if input_files != self._files:
            self._files, self._copy = input_files, None
            return table_df
        if self._copy is None:
            partitioned_df = table_df.repartitionByRange(self._column)
            self._copy = write_sorted_by_key(
                partitioned_df, [self._column], new_scratch_path(table_df.sparkSession)
            )
        return BatchKeys.in_rows(batch_df, self._column).near(self._copy)
