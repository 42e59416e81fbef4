"""Model lineage: a snapshot of a model's training rows and a reference to its parent model.

Input tables change over time, and a retrained model has more rows than any one of them. The encoded
rows are therefore persisted with the model, for use in later retraining and audits.
"""

from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from cohortlens.functions.sql import literal
from cohortlens.operators.frames import with_columns
from cohortlens.schemas import DOUBLE, FLAG, INT, TEXT, build_schema
from cohortlens.sources.store import Store

FITTED_ROWS_OUTPUT = "fitted_rows"

# Row origins. IDs are unique only within an origin, so the same ID in both refers to two different students.
PAST, ENROLLED = "past", "enrolled"

FITTED_ROW_KEY = ["origin", "student_id"]

# A row's generation is that of the first model trained on it.
FITTED_ROWS_SCHEMA = build_schema(
    origin=TEXT,
    student_id=TEXT,
    generation=INT,
    dropped_out=FLAG,
    features=ArrayType(DOUBLE),
)


def to_fitted_rows(df: DataFrame, origin: str, generation: int = 1) -> DataFrame:
    """Convert labelled rows with ``features`` to ``FITTED_ROWS_SCHEMA``."""
    return with_columns(
        df, origin=literal(origin), generation=literal(generation)
    ).select(*FITTED_ROWS_SCHEMA.names)


@dataclass(frozen=True)
class Lineage:
    """The ``folder`` and row count of a model's training data, shared by all models in a comparison.

    ``split_seed`` is the seed of the first generation's train/test split, if it had one.
    """

    folder: str
    n_students: int
    split_seed: int | None = None
    generation: int = 1
    parent_id: str | None = None

    @classmethod
    def begin(
        cls,
        store: Store,
        df: DataFrame,
        origin: str = PAST,
        split_seed: int | None = None,
    ) -> Self:
        """Start a lineage for a model with no parent by writing its labelled rows, which must have ``features``."""
        return cls(*_write_fitted_rows(store, to_fitted_rows(df, origin)), split_seed)

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FITTED_ROWS_SCHEMA).parquet(self.folder)

    def unseen(self, enrolled_df: DataFrame) -> DataFrame:
        """Return the rows of ``enrolled_df`` for students that the model was not trained on."""
        fitted_df = self.rows(enrolled_df.sparkSession).filter(
            f"origin = {literal(ENROLLED)}"
        )
        return enrolled_df.join(fitted_df, "student_id", "left_anti")

    def extended(
        self,
        store: Store,
        enrolled_df: DataFrame,
        excluded_df: DataFrame,
        parent_id: str,
    ) -> Self:
        """Write the next generation's training rows: the existing rows plus new students from ``enrolled_df``.

        Existing students keep their rows, so adding the same cohort twice inserts nothing.
        """
        existing_df = self.rows(store.spark)
        new_df = to_fitted_rows(enrolled_df, ENROLLED, self.generation + 1).join(
            existing_df, FITTED_ROW_KEY, "left_anti"
        )
        return self.followed_by(
            store, existing_df.unionByName(new_df), excluded_df, parent_id
        )

    def followed_by(
        self, store: Store, df: DataFrame, excluded_df: DataFrame, parent_id: str
    ) -> Self:
        """Write ``df`` as the next generation's training rows.

        Enrolled students in ``excluded_df`` are removed, even if an earlier generation was trained on them.
        """
        filtered_df = df.join(
            with_columns(excluded_df, origin=literal(ENROLLED)),
            FITTED_ROW_KEY,
            "left_anti",
        )
        return type(self)(
            *_write_fitted_rows(store, filtered_df),
            self.split_seed,
            self.generation + 1,
            parent_id,
        )

    def to_document(self, store: Store) -> dict[str, Any]:
        """Serialize the lineage for ``store``, copying rows from any other store so that each is self-contained."""
        is_in_store = self.folder.startswith(f"{store.root}/{FITTED_ROWS_OUTPUT}/")
        folder = (
            self.folder
            if is_in_store
            else _write_fitted_rows(store, self.rows(store.spark))[0]
        )
        return asdict(replace(self, folder=store.relative(folder)))

    @classmethod
    def from_document(cls, store: Store, document: dict[str, Any]) -> Self:
        return cls(**document | {"folder": f"{store.root}/{document['folder']}"})


def _write_fitted_rows(store: Store, df: DataFrame) -> tuple[str, int]:
    n_rows = store.write_table(
        FITTED_ROWS_OUTPUT, df.select(*FITTED_ROWS_SCHEMA.names)
    ).count()
    return store.path(FITTED_ROWS_OUTPUT), n_rows
