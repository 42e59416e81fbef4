"""Read and write a store's risk table. Several jobs can produce one; readers get the most recently written."""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortlens.operators.risk_reports import (
    update_risk_totals,
    risk_totals,
    summarize_totals,
)
from cohortlens.runtime import materialize, run_concurrently
from cohortlens.schemas import (
    FACTOR_VALUES,
    LONG,
    RISK_SUMMARY,
    RISK_TABLE,
    SCORED_RISK_TABLE,
    TEXT,
    build_schema,
)
from cohortlens.sources.buckets import choose_bucket_count, read_bucket_count
from cohortlens.sources.csv_files import write_csv
from cohortlens.sources.key_order import BatchKeys, lookup_options
from cohortlens.sources.keyed_table import KeyedTable
from cohortlens.sources.ledger import SemesterLedger
from cohortlens.sources.store import OutputMismatchError, MissingOutputError, Store

# Output names for the table built from issued scores, the CSV export of a model-scored table, and the summary.
PUBLISHED_RISK = "published_risk"
SCORED_RISK = "risk_table"
RISK_SUMMARY_OUTPUT = "risk_summary"

# The serving table used for lookups and upserts, and the semester table with matching bucketing.
RISK_BY_STUDENT = "risk_by_student"
SEMESTERS_BY_STUDENT = "semesters_by_student"

# Exact totals that let an update refresh the summary without scanning the table.
RISK_TOTALS_OUTPUT = "risk_totals"
_RISK_TOTALS_SCHEMA = build_schema(
    risk_tier=TEXT,
    counseling_track=TEXT,
    n_students=LONG,
    n_scored=LONG,
    probability_units=LONG,
)

_SERVING_POINTER_OUTPUT = "served_risk"


@dataclass(frozen=True)
class _ServingPointer:
    """The output to serve, the marker of the model that scored it, and whether semesters are stored with it."""

    output: str = SCORED_RISK
    model_marker: str | None = None
    has_semesters: bool = False


@dataclass
class SharedSemesters:
    """Materialized semesters reused across successive risk tables, and the ``folder`` they were last written to."""

    rows: DataFrame
    folder: str | None = None


@dataclass(frozen=True)
class RiskTables:
    """Manage risk tables and the pointer to the one being served. Data and pointer changes commit atomically."""

    store: Store

    def _served(self) -> _ServingPointer:
        return (
            _ServingPointer(**self.store.read_document(_SERVING_POINTER_OUTPUT))
            if self.store.has(_SERVING_POINTER_OUTPUT)
            else _ServingPointer()
        )

    def _serve(self, pointer: _ServingPointer) -> None:
        self.store.write_document(_SERVING_POINTER_OUTPUT, asdict(pointer))

    def _by_student(self) -> KeyedTable:
        return KeyedTable(
            self.store, RISK_BY_STUDENT, SCORED_RISK_TABLE, ["student_id"]
        )

    def _ledger(self) -> SemesterLedger:
        return SemesterLedger(self.store, SEMESTERS_BY_STUDENT)

    def _write_summary(self, totals_df: DataFrame, model_marker: str) -> None:
        written_df = self.store.write_json(RISK_TOTALS_OUTPUT, totals_df, model_marker)
        self.store.write_json(
            RISK_SUMMARY_OUTPUT, summarize_totals(written_df.coalesce(1)), model_marker
        )

    def _write_semesters(
        self, semesters: DataFrame | SharedSemesters, n_buckets: int
    ) -> None:
        """Write semesters, skipping shared ones whose stored version is current and has the same bucket count."""
        shared = (
            semesters
            if isinstance(semesters, SharedSemesters)
            else SharedSemesters(semesters)
        )
        current_path = next(self.store.versions(SEMESTERS_BY_STUDENT), None)
        if (
            not current_path
            or current_path != shared.folder
            or read_bucket_count(self.store.files, current_path) != n_buckets
        ):
            self._ledger().replace(shared.rows, n_buckets)
            shared.folder = self.store.path(SEMESTERS_BY_STUDENT)

    def exists(self) -> bool:
        return self.store.has(self._served().output)

    def write_published(self, risk_df: DataFrame) -> DataFrame:
        """Write Parquet partitioned by risk tier, since alerts and most listings filter on it."""
        with self.store.together() as txn:
            with txn.new_version(PUBLISHED_RISK) as path:
                sorted_df = risk_df.sortWithinPartitions("risk_tier", "student_id")
                sorted_df.write.options(**lookup_options("student_id")).partitionBy(
                    "risk_tier"
                ).parquet(path)
            RiskTables(txn)._serve(_ServingPointer(PUBLISHED_RISK))
        return self.store.read_table(PUBLISHED_RISK, risk_df.schema)

    def write_scored(
        self,
        risk_df: DataFrame,
        model_marker: str,
        semesters: DataFrame | SharedSemesters | None = None,
        export: bool = True,
    ) -> None:
        """Write a model's risk table keyed by student, its summary, and optionally a CSV ``export`` and ``semesters``.

        ``risk_df`` is scanned several times, so it should be materialized.
        """
        risk_df, n_buckets = risk_df.selectExpr(
            *SCORED_RISK_TABLE.names
        ), choose_bucket_count(risk_df.count())
        with self.store.together() as txn:
            tables = RiskTables(txn)

            def write_export() -> None:
                with txn.new_version(SCORED_RISK, model_marker) as path:
                    write_csv(risk_df, path)

            write_tasks = {
                RISK_BY_STUDENT: lambda: tables._by_student().replace(
                    risk_df, n_buckets
                ),
                RISK_SUMMARY_OUTPUT: lambda: tables._write_summary(
                    risk_totals(risk_df), model_marker
                ),
            }
            if export:
                write_tasks[SCORED_RISK] = write_export
            if semesters is not None:
                write_tasks[SEMESTERS_BY_STUDENT] = lambda: tables._write_semesters(
                    semesters, n_buckets
                )
            run_concurrently(txn.spark, write_tasks)
            tables._serve(
                _ServingPointer(RISK_BY_STUDENT, model_marker, semesters is not None)
            )

    def add_semesters(self, semesters_df: DataFrame) -> None:
        """Write current semesters with the serving table's bucketing, first rewriting that table by student if needed."""
        pointer = self._served()
        with self.store.together() as txn:
            tables = RiskTables(txn)
            if pointer.output != RISK_BY_STUDENT:
                risk_df = self.read_with_factors()
                tables._by_student().replace(
                    risk_df, choose_bucket_count(risk_df.count())
                )
            tables._ledger().replace(semesters_df, tables._by_student().n_buckets())
            tables._serve(replace(pointer, output=RISK_BY_STUDENT, has_semesters=True))

    def update(
        self, risk_df: DataFrame, semesters_df: DataFrame, batch_keys: BatchKeys
    ) -> DataFrame:
        """Upsert rows for a subset of the students in ``batch_keys`` and return their previous risk rows.

        The summary is updated incrementally, so no other students' rows are needed. The CSV export is not refreshed.
        """
        model_marker = self._served().model_marker
        totals_df = self.store.read_json(
            RISK_TOTALS_OUTPUT, _RISK_TOTALS_SCHEMA, model_marker
        )
        previous_df = materialize(
            batch_keys.near(self.read()).join(risk_df, "student_id", "left_semi")
        )
        with self.store.together() as txn:
            tables = RiskTables(txn)
            tables.ledger().upsert(semesters_df)
            tables._by_student().upsert(risk_df)
            tables._write_summary(
                update_risk_totals(totals_df, previous_df, risk_df), model_marker
            )
        return previous_df

    def scored_by(self, model_marker: str, or_issued: bool = False) -> Self:
        """Validate that this model scored the serving table and return ``self``. ``or_issued`` also allows no model marker."""
        if self._served().model_marker not in (
            (model_marker, None) if or_issued else (model_marker,)
        ):
            raise OutputMismatchError(
                f"The model in service has not scored the '{SCORED_RISK}' in {self.store.root}."
            )
        return self

    def read_with_factors(self) -> DataFrame:
        """Read the serving table, including ``top_risk_factors``, which is null for issued scores."""
        output_name = self._served().output
        if output_name == RISK_BY_STUDENT:
            return self._by_student().read()
        if output_name == SCORED_RISK:
            return self.store.read_csv(SCORED_RISK, SCORED_RISK_TABLE)
        published_df = self.store.read_table(PUBLISHED_RISK, RISK_TABLE)
        return published_df.withColumn(
            "top_risk_factors", lit(None).cast(FACTOR_VALUES)
        )

    def read(self) -> DataFrame:
        return self.read_with_factors().selectExpr(*RISK_TABLE.names)

    def ledger(self) -> SemesterLedger:
        """Return the serving table's semester ledger, or raise ``MissingOutputError`` if it has none."""
        if not self._served().has_semesters:
            raise MissingOutputError(
                f"The risk table in {self.store.root} has no '{SEMESTERS_BY_STUDENT}' beside it."
            )
        return self._ledger()

    def semesters(self) -> DataFrame | None:
        """Return the current semesters stored with the serving table, or ``None`` if it has none."""
        return self._ledger().read() if self._served().has_semesters else None

    def summary(self) -> DataFrame | None:
        """Return the summary written with the serving table, or ``None`` if it has none."""
        model_marker = self._served().model_marker
        return (
            self.store.read_json(RISK_SUMMARY_OUTPUT, RISK_SUMMARY, model_marker)
            if model_marker
            else None
        )
