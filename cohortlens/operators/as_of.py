"""As-of (point-in-time) joins: look up the log row in effect at a given timestamp.

Queries and log rows are unioned and sorted, and each query takes the latest preceding log row, avoiding a range join.
A skewed id would put one large sort in a single task, so its rows are also partitioned by day. Each day with a query
is seeded with the entries in effect at its start, carried forward from one aggregated row per earlier day.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from cohortlens.operators.frames import with_columns, aggregate_by
from cohortlens.runtime import materialize

# Ids above this row count are split by day, largest first. Any id past the cap has at most 1/MAX_BUSY_IDS of the rows.
BUSY_ROWS = 1000
MAX_BUSY_IDS = 50_000


def _get_start_of_day_entries(
    skewed_events: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``entry`` in effect at the start of each day on which a key is queried."""
    daily_entries = aggregate_by(
        skewed_events,
        [*key, "_day"],
        entry="max(entry)",
        is_asked="bool_or(_question IS NOT NULL)",
    )
    prior_days_window = f"PARTITION BY {', '.join(key)} ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        with_columns(daily_entries, entry=f"max(entry) OVER ({prior_days_window})")
        .filter("is_asked AND entry IS NOT NULL")
        .drop("is_asked")
    )


def as_of_join(
    queries: DataFrame,
    log: DataFrame,
    key: Sequence[str],
    as_of_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``entry``: the non-key columns of the key's latest log row at or before ``as_of_column``, or null if none.

    The first column of ``order_by`` is the log timestamp, and the rest break ties. The first column of ``key``
    is the id that may be skewed. Keys and timestamps must not be null.
    """
    id_column = key[0]
    payload_columns = dict.fromkeys(
        [*order_by, *(name for name in log.columns if name not in key)]
    )
    query_columns = [name for name in queries.columns if name not in key]
    events = log.selectExpr(
        *key,
        f"{order_by[0]} AS _time",
        f"struct({', '.join(payload_columns)}) AS entry",
    ).unionByName(
        queries.selectExpr(
            *key,
            f"{as_of_column} AS _time",
            f"struct({', '.join(query_columns)}) AS _question",
        ),
        allowMissingColumns=True,
    )

    skewed_counts = aggregate_by(events, [id_column], _size="count(*)").filter(
        f"_size > {BUSY_ROWS}"
    )
    top_skewed_ids = broadcast(
        skewed_counts.orderBy(desc("_size"), id_column).limit(MAX_BUSY_IDS)
    )
    dated_events = with_columns(
        events.join(top_skewed_ids, id_column, "left"),
        _day="IF(_size IS NULL, NULL, to_date(_time))",
    ).drop("_size")
    all_events = dated_events.unionByName(
        _get_start_of_day_entries(dated_events.filter("_day IS NOT NULL"), key),
        allowMissingColumns=True,
    )

    # Carried-forward entries have a null timestamp and sort first. On ties, log entries sort before queries.
    running_window = f"""PARTITION BY {", ".join(key)}, _day ORDER BY _time, _question IS NOT NULL ROWS UNBOUNDED PRECEDING"""
    results = with_columns(
        all_events, entry=f"max(entry) OVER ({running_window})"
    ).filter("_question IS NOT NULL")
    return results.select(*key, "_question.*", "entry").select(
        *queries.columns, "entry"
    )


def find_skewed_ids(tables: Sequence[DataFrame], id_column: str) -> DataFrame | None:
    """Return the ids with more than ``BUSY_ROWS`` rows across all tables, or ``None`` if there are none."""
    ids = reduce(DataFrame.union, (table.select(id_column) for table in tables))
    skewed_ids = materialize(
        ids.groupBy(id_column).count().filter(f"count > {BUSY_ROWS}").select(id_column)
    )
    n_skewed = skewed_ids.count()
    if not n_skewed:
        return None
    return broadcast(skewed_ids) if n_skewed <= MAX_BUSY_IDS else skewed_ids


def as_of_join_by_entity(
    queries: DataFrame,
    log: DataFrame,
    key: Sequence[str],
    as_of_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return one row per query and log key with the same id, adding ``entry`` as in :func:`as_of_join`.

    ``last_<time>`` is the key's latest timestamp. A query with a null timestamp or no log rows is kept once, with nulls.
    Both sides are shuffled by id alone and one task joins all rows of an id, so exclude ids from :func:`find_skewed_ids`.
    """
    id_column, time_column = key[0], order_by[0]
    payload_sql = ", ".join(
        dict.fromkeys([*order_by, *(name for name in log.columns if name not in key)])
    )
    key_window = f"PARTITION BY {', '.join(key)} ORDER BY {payload_sql}"
    intervals = log.repartition(id_column).selectExpr(
        f"{id_column} AS _id",
        *key[1:],
        f"struct({payload_sql}) AS entry",
        f"max({time_column}) OVER ({key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_{time_column}",
        f"lead({time_column}) OVER ({key_window}) AS _until",
        f"lag(false, 1, true) OVER ({key_window}) AS _is_first",
        f"lead(false, 1, true) OVER ({key_window}) AS _is_last",
    )
    has_started = f"coalesce(entry.{time_column} <= {as_of_column}, true)"
    # A query that predates a key's first row still matches that row, so the key is returned with a null entry.
    in_interval = f"{as_of_column} IS NOT NULL AND (_is_first OR {has_started}) AND (_is_last OR {as_of_column} < _until)"
    joined = queries.join(
        intervals, expr(f"{id_column} = _id AND {in_interval}"), "left"
    )
    return with_columns(joined, entry=f"IF({has_started}, entry, NULL)").drop(
        "_id", "_until", "_is_first", "_is_last"
    )
