"""Corpus jobs that run on the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables of a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
)

from cohortlens.llm import bpe
from cohortlens.llm.alignment import AlignedCorpus
from cohortlens.llm.collocations import PhraseRules, mine_collocations
from cohortlens.llm.examples import SampleLimits, is_held_out
from cohortlens.llm.fingerprints import ChunkSizes, with_fingerprints
from cohortlens.llm.host_reputation import ReputationPolicy, filter_urls
from cohortlens.llm.language import fit_language_model, identify_language
from cohortlens.llm.line_dedup import LineChunking, remove_repeated_lines
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.near_dedup import find_near_duplicate_groups
from cohortlens.llm.quality import fit_quality_model, score_quality
from cohortlens.llm.rule_tables import RULES_SCHEMA, rules_to_dataframe
from cohortlens.llm.sanitise import DisclosurePolicy, sanitise
from cohortlens.llm.similar_pairs import SimilarityConfig
from cohortlens.llm.token_counts import TokenizerFile, count_tokens
from cohortlens.llm.top_k import quantise, search_top_k
from cohortlens.llm.urls import ALLOW, BLOCK, UrlRule, extract_path
from cohortlens.operators.ranking import number_rows
from cohortlens.runtime import new_scratch_path
from cohortlens.sources.tables import repartition_across_cores

SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    if os.path.isabs(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the absolute path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assign_source_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the distinct ``source`` values, in code-point order with nulls last."""
    sources = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.3,
    bounds: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Score the quality of every document with a model trained on the labels outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_quality(
        repartition_across_cores(docs), fit_quality_model(docs, labels, bounds=bounds)
    )
    predicted = (col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, sizes: ChunkSizes = ChunkSizes()
) -> DataFrame:
    """Fingerprint every document, so that its containment in others can be measured without the texts."""
    return with_fingerprints(
        repartition_across_cores(read_corpus_table(spark, data_dir)), sizes
    ).select("doc_id", "fingerprint")


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, chunking: LineChunking = LineChunking()
) -> DataFrame:
    """Remove from each document the chunks of lines that occurred earlier in the corpus."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir), chunking)
    return cleaned.select(
        "doc_id",
        "text",
        size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def personal_data(
    spark: SparkSession,
    data_dir: str,
    *,
    generalise_from: float = DisclosurePolicy.generalise_from,
    remove_from: float = DisclosurePolicy.remove_from,
    discount: float = DisclosurePolicy.discount,
) -> DataFrame:
    """Detect personal data (PII) and the terms that disclose it in every document, and return the sanitised text."""
    policy = DisclosurePolicy(
        generalise_from=generalise_from, remove_from=remove_from, discount=discount
    )

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [kind.name for kind in policy.kinds]
    return sanitise(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), policy
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("term")).cast("long").alias("n_term"),
        col("text").alias("sanitised_text"),
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.65,
    bounds: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Identify the language of every document with a model trained on the documents outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()), bounds=bounds)
    predictions = identify_language(
        repartition_across_cores(docs), model, min_score=min_score
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    token_limit: int = 2048,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in every document. Runs that share a cache_dir encode only uncached texts."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer_file = TokenizerFile.read(resolve_tokenizer_path(tokenizer))
    counts = count_tokens(docs, tokenizer_file, cache_dir or new_scratch_path(spark))
    return counts.withColumn("over_limit", col("n_tokens") > token_limit)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weight_cycle: Sequence[float] = (1, 2, 3),
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of copies in the mix, weighting sources round-robin from weight_cycle."""
    docs = read_corpus_table(spark, data_dir)
    weights = assign_source_weights(docs, weight_cycle)
    mixed = mix_sources(
        docs, weights, budget_share=budget_share, max_copies=max_copies, seed=seed
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: SimilarityConfig = SimilarityConfig(shingle_words=4),
) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        repartition_across_cores(read_corpus_table(spark, data_dir)), similarity
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top-k quantised embeddings by inner product for each vector whose id is divisible by query_every."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), scale).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search_top_k(queries, vectors, k)


def token_round_trip(
    spark: SparkSession, data_dir: str, *, ranks: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(ranks))
    return bpe.encode(
        repartition_across_cores(read_corpus_table(spark, data_dir)),
        vocabulary,
        round_trip=True,
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: PhraseRules = PhraseRules(),
    top: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by association score, which is high if their parts rarely occur apart."""
    return mine_collocations(read_corpus_table(spark, data_dir), rules, top)


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align two tokenisations of every document, and measure the corpus-wide frequency of its alignment links."""
    tokenizer_files = (
        TokenizerFile.read(resolve_tokenizer_path(name))
        for name in (tokenizer_a, tokenizer_b)
    )
    aligned = AlignedCorpus.encode(
        repartition_across_cores(read_corpus_table(spark, data_dir)), *tokenizer_files
    ).supported_alignments()
    size_columns = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_cuts",
        "n_links": "a_links",
    }
    return aligned.selectExpr(
        "doc_id",
        *(f"bigint(size({column})) AS {name}" for name, column in size_columns.items()),
        "n_best",
        "count_sum",
        "IF(size(a_cuts) = 0, '', sha2(groups, 256)) AS groups_sha256",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[UrlRule] = SITE_RULES,
    rule_table: str | None = None,
    policy: ReputationPolicy = ReputationPolicy(),
    doc_id_pattern: str = r"/([0-9]+)(?:\.[a-z]+|/)?$",
) -> DataFrame:
    """Allow or block every page by the longest matching rule, falling back to its site's share of bad pages.

    Pages are joined to labels on the document id that doc_id_pattern extracts from the URL path. A page is bad
    if it is labelled toxic or low quality. rule_table is the path to a Parquet table of extra rules, of any size.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(extract_path(col("url")), doc_id_pattern, 1).try_cast(
        "long"
    )
    labelled = pages.withColumn("doc_id", doc_id).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = labelled.selectExpr("url", "greatest(quality = 0, toxic = 1) AS is_bad")
    extra_rules = (
        spark.read.parquet(rule_table).select(*RULES_SCHEMA.names)
        if rule_table
        else None
    )
    all_rules = (
        rules
        if extra_rules is None
        else rules_to_dataframe(spark, rules).union(extra_rules)
    )
    return filter_urls(pages, outcomes, all_rules, policy).drop("url")
