"""CSV reading and writing that round-trips exactly, except that Spark may drop a NUL character from quoted text."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    from_json,
    inline,
    lit,
    lower,
    split,
    to_json,
    translate,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from cohortlens.runtime import session_settings
from cohortlens.schemas import TEXT, build_schema
from cohortlens.sources.csv_records import (
    QuoteAnalysis,
    read_text_lines,
    reassemble_records,
)
from cohortlens.sources.filesystem import FileSystem

# Keep files small enough for a single task, so that reading them needs no record boundary detection.
MAX_ROWS_PER_FILE = 1_000_000

# A file is split across tasks if it exceeds the table size per core, clamped to these bounds.
MIN_SHARED_BYTES = 64 * 2**20
MAX_UNSHARED_BYTES = 2**30


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header. Nulls become empty fields, empty strings ``""`` and nested types JSON."""
    flat_df = df.withColumns(
        {field.name: to_json(field.name) for field in _nested_fields(df.schema)}
    )
    flat_df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    total_bytes = FileSystem(spark, path).total_bytes(path)
    max_bytes = min(
        max(total_bytes // spark.sparkContext.defaultParallelism, MIN_SHARED_BYTES),
        MAX_UNSHARED_BYTES,
    )
    return (
        total_bytes > max_bytes
        and not spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > max_bytes)
        .isEmpty()
    )


def _parse_records(
    records_df: DataFrame, schema: StructType, options: dict[str, str]
) -> DataFrame:
    header_names = split(lower(translate("record", '"', "")), ",")
    invalid_header = records_df.filter(
        col("is_header")
        & (header_names != lit([name.lower() for name in schema.names]))
    ).first()
    if invalid_header:
        raise ValueError(
            f"The CSV header {invalid_header.record[:1000]!r} does not name the columns {schema.names}."
        )
    # Exploding a single-element array stops Catalyst from duplicating from_csv in every filter on a parsed field.
    return records_df.filter("NOT is_header").select(
        inline(array(from_csv("record", schema.toDDL(), options)))
    )


def _read_flat(
    spark: SparkSession, path: str, schema: StructType, single_line: bool
) -> DataFrame:
    # By default Spark reads both an empty field and "" as null. A nullValue that occurs in no file distinguishes them.
    options = {"mode": "FAILFAST", "escape": '"', "nullValue": uuid.uuid4().hex}
    if not single_line and _has_large_file(spark, path):
        # Both passes must see the same input splits, even if executors are added or removed between them.
        with session_settings(
            spark,
            {
                "spark.sql.files.minPartitionNum": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        ):
            lines_df = read_text_lines(spark, path)
            quote_analysis = QuoteAnalysis.of(lines_df)
            if quote_analysis.is_regular and quote_analysis.has_line_breaks:
                return _parse_records(
                    reassemble_records(lines_df, quote_analysis), schema, options
                )
        single_line = quote_analysis.is_regular
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        multiLine=not single_line,
        **options,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, single_line: bool = False
) -> DataFrame:
    """Read CSV with an explicit schema, failing on any header or field that does not match it.

    Large files are split across tasks after a quote analysis pass. Set ``single_line`` to skip that pass if no field
    contains a line break. Only files with unescaped quotes, as in ``5" disk``, must still be read by a single task.
    """
    nested_types = {field.name: field.dataType for field in _nested_fields(schema)}
    flat_schema = build_schema(
        **{
            field.name: TEXT if field.name in nested_types else field.dataType
            for field in schema
        }
    )
    df = _read_flat(spark, path, flat_schema, single_line)
    return df.withColumns(
        {
            name: from_json(name, data_type, {"mode": "FAILFAST"})
            for name, data_type in nested_types.items()
        }
    )
