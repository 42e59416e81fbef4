import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc, spark_partition_id

from cohortlens.operators.ranking import number_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def items(spark):
    """Return a DataFrame skewed towards one group and one score."""
    rng = random.Random(1)
    groups = ["hot"] * 7 + ["it's cold", "", None]
    scores = [0.5] * 5 + [0.1, 0.9]
    rows = [
        (f"id{n}", rng.choice(groups), rng.choice(scores), rng.randint(1, 2**33))
        for n in range(2000)
    ]
    return spark.createDataFrame(rows, "id string, team string, score double, n long")


def _collect_sorted_by_score(df):
    return sorted(df.collect(), key=lambda row: (-row.score, row.id))


def test_row_numbers_are_consecutive_from_one(items):
    ranked_df = number_rows(items, [desc("score"), "id"], total="total")
    assert [
        (row.position, row.total) for row in _collect_sorted_by_score(ranked_df)
    ] == [(n, 2000) for n in range(1, 2001)]
    assert ranked_df.columns == [*items.columns, "position", "total"]


@pytest.mark.parametrize("weight", [None, "n"])
def test_running_totals_restart_in_each_group(items, weight):
    rows = _collect_sorted_by_score(
        number_rows(
            items, [desc("score"), "id"], within="team", weight=weight, total="total"
        )
    )
    running_totals = Counter()
    for row in rows:
        running_totals[row.team] += row.n if weight else 1
        assert row.position == running_totals[row.team]
    assert all(row.total == running_totals[row.team] for row in rows)


def test_skewed_group_with_ties_is_spread_across_partitions(items):
    ranked_df = number_rows(items, [desc("score"), "id"], within="team")
    assert (
        max(
            size
            for _, size in ranked_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000 / 4
    )


@pytest.mark.parametrize("within", [None, "team"])
def test_empty_input_returns_no_rows(items, within):
    assert (
        number_rows(
            items.filter("score > 1"), ["id"], within=within, total="total"
        ).collect()
        == []
    )


def test_row_numbers_are_stable_across_task_retries(items):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 0
        ):
            raise ConnectionError("lost")

    order = [desc("score"), "id"]
    retried_df = number_rows(items.mapInArrow(fail_first_attempt, items.schema), order)
    assert _collect_sorted_by_score(retried_df) == _collect_sorted_by_score(
        number_rows(items, order)
    )
