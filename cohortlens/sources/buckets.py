"""Bucketed Parquet tables: a key lookup reads one file, and identically bucketed tables join without a shuffle.

Spark only reads bucketing metadata from its catalog. Each table is registered just long enough to plan a read or
write, so its directory is self-describing and no persistent metastore is needed.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.functions.sql import literal
from cohortlens.sources.filesystem import FileSystem
from cohortlens.sources.key_order import lookup_options

KEYS_PER_BUCKET = 500_000
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536

_BUCKET_COUNT_FILE = "_BUCKETS"


def choose_bucket_count(n_keys: int) -> int:
    """Return a power-of-two bucket count that sizes each bucket for a single task."""
    return min(
        2 ** math.ceil(math.log2(max(n_keys / KEYS_PER_BUCKET, MIN_BUCKETS))),
        MAX_BUCKETS,
    )


def read_bucket_count(fs: FileSystem, table_dir: str) -> int | None:
    """Return the bucket count of the table in ``table_dir``, or ``None`` if it is not bucketed."""
    path = f"{table_dir}/{_BUCKET_COUNT_FILE}"
    return int(fs.read_text(path)) if fs.exists(path) else None


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table_name = f"spark_catalog.default.cohortlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, key_columns: Sequence[str], n_buckets: int, table_dir: str
) -> None:
    """Write one key-sorted file per bucket, with bucketing and Bloom filters on the first key column."""
    fs = FileSystem(df.sparkSession, table_dir)
    writer = (
        df.repartition(n_buckets, key_columns[0])
        .write.bucketBy(n_buckets, key_columns[0])
        .sortBy(*key_columns)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=fs.qualified(table_dir),
            **lookup_options(key_columns[0]),
        )
    fs.write_text(f"{table_dir}/{_BUCKET_COUNT_FILE}", str(n_buckets))


def read_bucketed(
    spark: SparkSession, schema: StructType, key_columns: Sequence[str], table_dir: str
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, falling back to plain Parquet if it is not bucketed."""
    fs = FileSystem(spark, table_dir)
    n_buckets = read_bucket_count(fs, table_dir)
    if not n_buckets:
        return spark.read.schema(schema).parquet(table_dir)
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({key_columns[0]}) SORTED BY ({", ".join(key_columns)}) INTO {n_buckets} BUCKETS
                LOCATION {literal(fs.qualified(table_dir))}""")
        return spark.table(table_name).toDF(*schema.names)
