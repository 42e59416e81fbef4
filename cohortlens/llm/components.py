"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019), implemented with DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from cohortlens.llm.hot_keys import salted_join
from cohortlens.llm.staging import Stage


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Run one iteration over edges from a ``node`` to a smaller ``parent``. The edge count never grows.

    Each node keeps only its minimum parent and shortcuts to that parent's own minimum parent. Its other parents are
    hooked to the minimum parent.
    """
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    with_grandparents = salted_join(
        edges, min_parents.toDF("parent", "onward"), "parent", salt="node", how="left"
    )
    target = coalesce("onward", "parent")
    is_min_parent = col("parent") == col("least")
    source = when(is_min_parent, col("node")).otherwise(col("least"))
    return (
        with_grandparents.join(min_parents, "node")
        .groupBy(
            greatest(source, target).alias("node"),
            least(source, target).alias("parent"),
        )
        .agg(bool_or(~is_min_parent | col("onward").isNotNull()).alias("moved"))
        .filter("node != parent")
    )


def connected_components(pairs: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest id in its component, as ``parent``.

    The smallest id of each component has no row. Star graphs converge immediately and chains in a logarithmic
    number of iterations, each of which is checkpointed through ``stage``.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    edges = edges.filter("node != parent")
    while True:
        compressed = stage(_compress_paths(edges))
        edges = compressed.drop("moved")
        if compressed.filter("moved").isEmpty():
            return edges
