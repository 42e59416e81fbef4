"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.checks import collect_rows

SYLLABLES = {
    "north": ("sk", "vin", "ter", "fjo", "rd", "hus", "øy", "berg", "str", "and"),
    "south": ("la", "mi", "co", "pa", "no", "ñe", "qui", "za", "lu", "ó"),
    "east": ("ко", "ва", "ст", "ни", "про", "ль", "жи", "да", "ре", "мы"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\x00",
    "12 345",
    "\ufeff😀 e\u0301 İ\u00a0中文\u2028x",
    "<|endoftext|> it's  so\r\n",
)


def words(seed: int, n_words: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(seed: int, n_words: int, language: str = "north") -> str:
    return " ".join(words(seed, n_words, language))


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame with three partitions.

    IDs are sequential from 0 unless ``doc_id`` is given. All other columns are strings.
    """
    texts = list(texts)
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, **string_columns})
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, plus one whose name requires quoting."""
    return docs.withColumns({name: lit("mine") for name in (*names, "a.b c")})


def collect_sorted_by_id(df: DataFrame) -> list[dict[str, Any]]:
    return sorted(
        collect_rows(df),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, repr(row)),
    )


def read_column_by_id(
    data_dir: str, column: str = "text", table: str = "documents"
) -> dict[int, Any]:
    data = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column], strict=True))


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
