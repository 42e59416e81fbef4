"""Batch and streaming readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schemas import INPUT_TABLES
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.filesystem import FileSystem

# Set this session config to "true" if no input CSV has multiline fields. This saves a pass over large files.
SINGLE_LINE_CSV = "spark.cohortlens.singleLineCsv"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``; either may be a file or a directory.

    The ``csv_uploads`` table can also be read from a directory of raw uploaded files with that name.
    """
    schema = INPUT_TABLES[name]
    base_path = f"{data_dir}/{name}"
    fs = FileSystem(spark, base_path)
    if not fs.exists(f"{base_path}.parquet"):
        if fs.exists(f"{base_path}.csv"):
            return read_csv(
                spark,
                f"{base_path}.csv",
                schema,
                spark.conf.get(SINGLE_LINE_CSV, "").lower() == "true",
            )
        if name == "csv_uploads" and fs.exists(base_path):
            return _read_upload_folder(spark, base_path)
    return spark.read.schema(schema).parquet(f"{base_path}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream, processing each new file once."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal path must be a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _read_upload_folder(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Read a directory of uploaded files as a ``csv_uploads`` table. ``upload_id`` is a hash of the file path."""
    return spark.read.text(upload_dir, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS upload_id",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS file_text",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS uploaded_at",
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table, which may be a single row group, across all cores before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df
