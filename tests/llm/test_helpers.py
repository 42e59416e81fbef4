from itertools import accumulate
from pathlib import Path

from pyspark.sql.functions import col, expr, spark_partition_id

from cohortlens.catalog import discover_jobs
from cohortlens.cli import build_parser
from cohortlens.llm import jobs
from cohortlens.llm.columns import prefix_scan
from cohortlens.llm.hot_keys import salted_join
from cohortlens.llm.similar_pairs import SimilarityConfig
from cohortlens.llm.staging import staging_area, materialise
from cohortlens.runtime import session_settings


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, many_partitions):
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 5000 THEN 0 WHEN id < 5990 THEN id END AS key"
    )
    lookup_df = spark.range(5500).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(
            skewed_df, lookup_df, "key", salt="id", how="left"
        ).withColumn("task", spark_partition_id())
        result = joined_df.toPandas().sort_values("id")
    assert (
        result["value"].fillna(1).tolist()
        == [0] * 5000 + list(range(-5000, -5500, -1)) + [1] * 500
    )
    assert result["task"].value_counts().max() < 2000


def test_prefix_scan_computes_cumulative_sums_for_short_arrays(spark):
    arrays_df = spark.range(20).select(
        expr("slice(sequence(1, 20), 1, int(id))").alias("values")
    )
    for values, totals in arrays_df.select(
        "values", prefix_scan(col("values"), lambda a, b: a + b)
    ).collect():
        assert totals == list(accumulate(values))


def test_staging_area_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with staging_area(spark) as stage:
        result_df = materialise(stage(spark.range(3)))
    assert result_df.count() == 3
    assert (
        paths_before < set(checkpoint_dir.iterdir())
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )


def test_cli_exposes_all_jobs_and_parses_config():
    assert len(discover_jobs(jobs)) == 13
    options = build_parser(discover_jobs(jobs)).parse_args(
        ["near_duplicates", "in", "--similarity", '{"min_percent": 90}']
    )
    assert options.similarity == SimilarityConfig(min_percent=90)
