"""Store the latest record for each student and semester, and merge in new records incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.operators.frames import with_columns
from cohortlens.operators.history import (
    RECORD_RECENCY,
    SEMESTER_KEY,
    summarize_record_marks,
    get_latest_records,
)
from cohortlens.operators.latest import latest_per_key
from cohortlens.schemas import HISTORY, SEMESTER_RECORDS, select_fields, build_schema
from cohortlens.sources.key_order import BatchKeys
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.sources.store import Store

_CROSS_SEMESTER_COLUMNS = ("cumulative_backlog", "dropped_out")

_LEDGER_SCHEMA = build_schema(
    select_fields(
        HISTORY,
        *(name for name in HISTORY.names if name not in _CROSS_SEMESTER_COLUMNS),
    ),
    select_fields(SEMESTER_RECORDS, *RECORD_RECENCY),
)


class SemesterLedger:
    """Store one row per student and semester so that student aggregates can be recomputed. A correction
    can raise a minimum or lower a sum, so the aggregates cannot be updated from new records alone.
    """

    def __init__(self, store: Store, name: str):
        self._table = KeyedTable(store, name, _LEDGER_SCHEMA, SEMESTER_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def replace(
        self, semesters_df: DataFrame, n_buckets: int | None = None
    ) -> DataFrame:
        """Overwrite the ledger with the latest semesters, optionally bucketed by student, and return the written rows."""
        return self._table.replace(semesters_df, n_buckets)

    def upsert(self, semesters_df: DataFrame) -> DataFrame:
        return self._table.upsert(semesters_df)

    def start_from(self, records_df: DataFrame) -> DataFrame:
        """Rebuild the ledger from ``records_df`` and return the latest record for each student and semester."""
        return self.replace(get_latest_records(summarize_record_marks(records_df)))

    def merge(self, records_df: DataFrame, batch_keys: BatchKeys) -> DataFrame:
        """Merge a batch into the ledger and return all current semesters for the students in ``batch_keys``.

        The most recent record takes precedence, so duplicate, late and replayed batches are safe.
        """
        return self.upsert(self._merged(records_df, batch_keys))

    def knows(self, records_df: DataFrame, batch_keys: BatchKeys) -> bool:
        """Check whether every record is stored or superseded. Reads only keys and recency columns to detect replays cheaply."""
        columns = (*SEMESTER_KEY, f"struct({', '.join(RECORD_RECENCY)}) AS recency")
        existing_df = batch_keys.near(self.read()).selectExpr(*columns).alias("known")
        keys_match = " AND ".join(
            f"arriving.{name} = known.{name}" for name in SEMESTER_KEY
        )
        join_condition = expr(f"{keys_match} AND arriving.recency <= known.recency")
        return (
            records_df.selectExpr(*columns)
            .alias("arriving")
            .join(existing_df, join_condition, "left_anti")
            .isEmpty()
        )

    def revised_by(self, records_df: DataFrame, batch_keys: BatchKeys) -> DataFrame:
        """Return the result of :meth:`merge` for only the students it would change, without writing anything."""
        is_unchanged = "bool_and(_is_known) OVER (PARTITION BY student_id)"
        return (
            with_columns(self._merged(records_df, batch_keys), _is_known=is_unchanged)
            .filter("NOT _is_known")
            .drop("_is_known")
        )

    def _merged(self, records_df: DataFrame, batch_keys: BatchKeys) -> DataFrame:
        existing_df = with_columns(batch_keys.exactly(self.read()), _is_known="true")
        incoming_df = summarize_record_marks(records_df).selectExpr(
            *_LEDGER_SCHEMA.names, "false AS _is_known"
        )
        return latest_per_key(
            existing_df.unionByName(incoming_df),
            SEMESTER_KEY,
            [*RECORD_RECENCY, "_is_known"],
        )
