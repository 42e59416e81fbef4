"""Pipeline that converts raw documents into token ids for a training data mix.

Each stage consumes the previous stage's full output. All stages but the last preserve the input columns,
even those whose names collide with an operator's own. Stages never truncate text, and return an
empty table for empty input. See the underlying operators for how ties and duplicate rows are handled.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cohortlens.llm import bpe
from cohortlens.llm.columns import apply_preserving_columns
from cohortlens.llm.jobs import (
    assign_source_weights,
    read_corpus_table,
    resolve_tokenizer_path,
)
from cohortlens.llm.language import fit_language_model, identify_language
from cohortlens.llm.line_dedup import remove_repeated_lines
from cohortlens.llm.mixing import mix_sources, explode_copies
from cohortlens.llm.near_dedup import drop_near_duplicates
from cohortlens.llm.staging import staging_area, materialise, temporary_results
from cohortlens.sources.tables import repartition_across_cores

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
RANKS_FILE = "byte_bpe_50k.tiktoken"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the ``lang`` labels and drop the documents it rejects.

    Null texts and texts with no letters are always dropped. If no document has a label, all are dropped.
    """
    model = fit_language_model(docs)
    return apply_preserving_columns(
        repartition_across_cores(docs),
        ["text"],
        lambda df: identify_language(df, model).filter("NOT rejected"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and recompute ``n_chars``. Drop a document only if this leaves it blank.

    Null and empty texts are kept unchanged.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_unchanged = size("removed_lines") == 0
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        return (
            remove_repeated_lines(df)
            .filter(is_unchanged | col("text").rlike(r"\S"))
            .withColumn("n_chars", n_chars)
        )

    return apply_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], deduplicate_lines
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked, directly or transitively, by 80% five-word shingle overlap.

    Null and empty texts never match other documents and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(repartition_across_cores(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents (zero to three copies each) so that each source's share of words matches its weight.

    A null source is treated as a separate source. Null and empty texts contribute no words.
    """
    weights = assign_source_weights(docs, SOURCE_WEIGHT_CYCLE)
    return apply_preserving_columns(
        docs,
        ["doc_id", "text", "source"],
        lambda df: explode_copies(mix_sources(df, weights)),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and round-trip decoding check. Null text is treated as empty."""
    encoded_df = bpe.encode(
        repartition_across_cores(docs),
        bpe.Vocabulary.read(resolve_tokenizer_path(RANKS_FILE)),
        round_trip=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trip_ok",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging intermediate results as Parquet.

    Each intermediate result is deleted once the next stage's output is written. The final output goes to
    ``output_dir``, which must be unused, or by default to a new directory under the shared directory.
    """
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as input_stack:
        for stage in intermediate_stages:
            with ExitStack() as output_stack, temporary_results(spark):
                write_and_read = output_stack.enter_context(staging_area(spark))
                docs = write_and_read(stage(spark, docs, sf_dir))
                input_stack.close()
                input_stack.push(output_stack.pop_all())
        return materialise(final_stage(spark, docs, sf_dir), output_dir)
