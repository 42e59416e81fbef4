"""Near-duplicate detection using LSH banding over SetSketch registers, followed by exact verification.

1. Documents with identical shingle sets are deduplicated before any comparison.
2. Sets that match on a band of registers share an LSH bucket. Each member is compared with the bucket's
   pivot, which resolves a cluster of near duplicates of any size in linear time.
3. An unresolved bucket may only share a common passage. Prefix filtering applies: two documents can match only if they
   share one of the rarest shingles of both, and those that do are compared with the smallest among them.
4. If several components remain, members outside the largest one are compared with all other members.
   No candidate that could match is dropped, and candidates that are already connected are not compared.

Comparisons run in tiles of bounded size. Pairs are only generated within a tile, which emits a spanning forest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cohortlens.llm.batches import map_groups, map_texts, to_utf8_bytes
from cohortlens.llm.components import connected_components
from cohortlens.llm.hot_keys import find_duplicate_rows, salted_join
from cohortlens.llm.set_sketch import sketch_sets
from cohortlens.llm.shingles import hashed_shingles
from cohortlens.llm.similar_pairs import (
    SimilarityConfig,
    rows_worth_verifying,
    verified_links,
)
from cohortlens.llm.staging import Stage, staging_area, materialise
from cohortlens.operators.frames import with_columns, aggregate_by

# A tile joins two blocks of roughly this weight. A document's weight is roughly its word count plus a fixed overhead.
BLOCK_WEIGHT = 250_000
_WEIGHT = "greatest(n_shingles, octet_length(text) div 8) + 500"

_FIRST_SIDE, _LAST_SIDE = -(2**63), 2**63 - 1
_IS_MIXED = "min(component) != max(component)"
_TILE_COLUMNS = ("tile", "doc_id", "side", "left", "right")
_SKETCH_COLUMNS = pa.schema(
    {"n_shingles": pa.int64(), "set_digest": pa.binary(), "registers": pa.binary()}
)


def with_sketches(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, a ``set_digest`` of the full shingle set, and the set's sketch ``registers``."""

    def sketch_batch(texts: list[bytes]) -> tuple[list[int], list[bytes], list[bytes]]:
        shingle_sets = [
            hashed_shingles(text, similarity.shingle_words) for text in texts
        ]
        registers = [
            row.tobytes() for row in sketch_sets(shingle_sets, similarity.n_registers)
        ]
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles) for shingles in shingle_sets],
            registers,
        )

    return map_texts(
        docs, "text", _SKETCH_COLUMNS, lambda: sketch_batch, slice_bytes=2**18
    )


def _assign_bucket_pivots(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each document with the ``pivot`` of each of its LSH buckets, excluding self-pairs.

    The pivot is the first member in a global pseudorandom ordering of documents, so it likely belongs to the
    bucket's largest cluster and is shared by many of that cluster's buckets.
    """
    band_width = similarity.band_registers
    band_exprs = [
        f"xxhash64({band}, substr(registers, {1 + band * band_width}, {band_width}))"
        for band in range(similarity.n_bands)
    ]
    members = representatives.select(
        "doc_id", "weight", explode(array(*map(expr, band_exprs))).alias("bucket")
    )
    collisions = find_duplicate_rows(
        members,
        ["bucket"],
        "doc_id",
        min_by("doc_id", xxhash64("doc_id")).alias("pivot"),
    )
    return collisions.filter("doc_id != pivot").drop("bucket").distinct()


def _n_blocks(weight: str) -> str:
    return f"ceil(({weight}) / {BLOCK_WEIGHT})"


def _block(n_blocks: str) -> Column:
    return pmod(F.hash("doc_id"), col(n_blocks))


def _block_ids(n_blocks: str) -> Column:
    return sequence(lit(0), col(n_blocks) - 1)


def _build_pivot_tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles with a pivot on the left and one block of the documents assigned to it on the right."""
    pairs = assignments.select("pivot", "doc_id", "weight").distinct()
    pivots = aggregate_by(pairs, ["pivot"], n_blocks=_n_blocks("sum(weight)"))
    right_rows = salted_join(pairs, pivots, "pivot", salt="doc_id").select(
        "pivot", _block("n_blocks"), "doc_id"
    )
    left_rows = pivots.select(
        "pivot",
        explode(_block_ids("n_blocks")).alias("block"),
        col("pivot").alias("doc_id"),
    )
    return with_columns(
        left_rows.union(right_rows),
        tile="xxhash64(pivot, block)",
        side=f"IF(doc_id = pivot, {_FIRST_SIDE}, doc_id)",
        left="doc_id = pivot",
        right="doc_id != pivot",
    ).select(*_TILE_COLUMNS)


def _with_components(members: DataFrame, forest: DataFrame) -> DataFrame:
    with_roots = members.join(forest.toDF("doc_id", "root"), "doc_id", "left")
    return with_columns(with_roots, component="coalesce(root, doc_id)").drop("root")


def _find_unresolved_members(assignments: DataFrame) -> DataFrame:
    """Return the documents that share a pivot with a document from another component."""
    mixed_pivots = aggregate_by(assignments, ["pivot"], is_mixed=_IS_MIXED).filter(
        "is_mixed"
    )
    return (
        salted_join(assignments, mixed_pivots, "pivot", salt="doc_id")
        .select("doc_id", "component")
        .distinct()
    )


def _find_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return the shingles that could be the rarest one a document shares with a match in another component.

    With shingles globally ordered rarest first, a pair's overlap is at most ``rest``, the count from its first shared
    shingle onwards. This prunes all but a short prefix and bounds the size of a match (Xiao et al., 2008).
    """

    def hash_shingles(batch: list[bytes]) -> list[list[np.ndarray]]:
        return [
            [
                hashed_shingles(text, similarity.shingle_words).view(np.int64)
                for text in batch
            ]
        ]

    hashed = map_texts(
        texts,
        "text",
        pa.schema({"shingles": pa.list_(pa.int64())}),
        lambda: hash_shingles,
    )
    numbered = stage(
        with_columns(
            hashed.drop("text", "registers"), number="monotonically_increasing_id()"
        )
    )
    postings = numbered.select(
        "number", "component", explode("shingles").alias("shingle")
    )
    aggregates = count("*").alias("n_holders"), expr(_IS_MIXED).alias("is_mixed")
    shared_shingles = find_duplicate_rows(
        postings, ["shingle"], "number", *aggregates
    ).filter("is_mixed")
    max_overlap_expr = "row_number() OVER (PARTITION BY number ORDER BY n_holders DESC, shingle) AS rest"
    ranked = shared_shingles.selectExpr("number", "shingle", max_overlap_expr).join(
        numbered.drop("shingles"), "number"
    )
    min_percent = similarity.min_percent
    prefixes = ranked.filter(f"100L * rest >= {min_percent} * n_shingles")
    return with_columns(
        prefixes,
        max_partner=f"{100 + min_percent}L * rest div {min_percent} - n_shingles",
    ).drop("number", "rest")


def _assign_prefix_pivots(prefixes: DataFrame) -> DataFrame:
    """Assign each document that could match on a prefix shingle the smallest possible match as its ``pivot``.

    The smaller text of a matching pair could also match a text of its own size. When the texts share
    only a common passage, a document that matches any of them also matches the pivot.
    """
    size_filter = "FILTER (WHERE n_shingles <= max_partner)"
    aggregates = (
        f"min(struct(n_shingles, xxhash64(doc_id), doc_id, component)) {size_filter} AS smallest",
        f"max(max_partner) {size_filter} AS largest",
        f"{_IS_MIXED} AS is_mixed",
    )
    grouped = find_duplicate_rows(
        prefixes, ["shingle"], "doc_id", *map(expr, aggregates)
    )
    eligible = grouped.filter(
        "is_mixed AND max_partner >= smallest.n_shingles AND n_shingles <= largest"
    )
    assignments = eligible.selectExpr(
        "doc_id",
        "weight",
        "smallest.doc_id AS pivot",
        "component = smallest.component AS is_connected",
    )
    return assignments.filter("doc_id != pivot").distinct()


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build a tile grid per pivot, comparing members outside the ``main`` component (rows) with all members (columns)."""
    component_weights = aggregate_by(
        members, ["pivot", "component"], weight="sum(weight)"
    )
    unresolved_pivots = aggregate_by(
        component_weights,
        ["pivot"],
        main="max(struct(weight, component)).component",
        n_rows=_n_blocks("sum(weight) - max(weight)"),
        n_columns=_n_blocks("sum(weight)"),
    ).filter("n_rows > 0")

    is_outside_main = col("component") != col("main")
    row_block = _block("n_rows")
    column_block = _block("n_columns")
    column_cells = transform(
        _block_ids("n_rows"), lambda row: row * col("n_columns") + column_block
    )
    row_cells = transform(
        _block_ids("n_columns"), lambda column: row_block * col("n_columns") + column
    )
    cells = when(is_outside_main, array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    return (
        salted_join(members, unresolved_pivots, "pivot", salt="doc_id")
        .withColumn("cell", explode(cells))
        .select(
            xxhash64("pivot", "cell"),
            "doc_id",
            when(is_outside_main, col("component")).otherwise(_LAST_SIDE),
            is_outside_main & (expr("cell div n_columns") == row_block),
            col("cell") % col("n_columns") == column_block,
        )
        .toDF(*_TILE_COLUMNS)
    )


def _links_in(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prefilter each tile using sketches, join the texts of the remaining rows, and return the verified edges."""
    sketched = tiles.join(candidates.drop("text"), "doc_id")
    prefiltered = map_groups(
        sketched,
        "tile",
        partial(rows_worth_verifying, similarity=similarity),
        sketched.schema,
    )
    # Force a sort-merge join: near duplicates compress so well that a small file can be far too large to broadcast.
    with_texts = prefiltered.join(
        candidates.select("doc_id", "text").hint("merge"), "doc_id"
    )
    return map_groups(
        with_texts,
        "tile",
        partial(verified_links, similarity=similarity),
        "doc_id long, other_id long",
    )


def _find_similarity_edges(
    representatives: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    """Return edges between ``representatives`` that give the same connected components as all their matches would."""
    assignments = stage(_assign_bucket_pivots(representatives, similarity))
    candidate_ids = assignments.selectExpr(
        "explode(array(doc_id, pivot)) AS doc_id"
    ).distinct()
    candidate_sketches = representatives.join(candidate_ids, "doc_id", "left_semi")
    candidates = texts.join(candidate_sketches, ["doc_id", "text_hash"]).dropDuplicates(
        ["doc_id", "text_hash"]
    )
    staged_candidates = stage(
        candidates.select(
            "doc_id",
            "n_shingles",
            "weight",
            "registers",
            to_utf8_bytes("text").alias("text"),
        )
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return stage(_links_in(tiles, staged_candidates.drop("weight"), similarity))

    forest = connected_components(find_edges(_build_pivot_tiles(assignments)), stage)
    unresolved = _find_unresolved_members(
        stage(_with_components(assignments, forest))
    ).join(staged_candidates.hint("merge"), "doc_id")
    assignments = stage(
        _assign_prefix_pivots(
            stage(_find_prefix_shingles(unresolved, similarity, stage))
        )
    )
    if assignments.filter("NOT is_connected").isEmpty():
        return forest
    edges = find_edges(_build_pivot_tiles(assignments.filter("NOT is_connected")))
    forest = (
        forest if edges.isEmpty() else connected_components(forest.union(edges), stage)
    )
    return forest.union(
        find_edges(
            _build_cross_component_tiles(stage(_with_components(assignments, forest)))
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    ``kept`` is true for the document whose id is the component id. Texts are compared in full, without truncation.
    A text that is null or has no words matches nothing. A row with a null id also matches nothing, has no
    component and is kept. Rows that share an id are treated as one document, with the matches of all
    its texts. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        "text",
        xxhash64("text").alias("text_hash"),
    )
    with staging_area(docs.sparkSession) as stage:
        sketches = stage(
            with_columns(with_sketches(texts, similarity), weight=_WEIGHT).drop("text")
        )
        eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        first_doc_aggs = {
            name: f"min_by({name}, doc_id)"
            for name in ("doc_id", "text_hash", "weight")
        }
        representatives = stage(
            aggregate_by(eligible, _SKETCH_COLUMNS.names, **first_doc_aggs)
        )
        representative_ids = representatives.select(
            "set_digest", col("doc_id").alias("original")
        )
        duplicates = salted_join(
            eligible.select("doc_id", "set_digest"),
            representative_ids,
            "set_digest",
            salt="doc_id",
        )
        duplicates = stage(
            duplicates.select("doc_id", "original").filter("doc_id != original")
        )

        forest = connected_components(
            _find_similarity_edges(representatives, texts, similarity, stage).union(
                duplicates
            ),
            stage,
        )
        grouped = sketches.select("doc_id", "n_shingles").join(
            forest.toDF("doc_id", "parent"), "doc_id", "left"
        )
        return materialise(
            with_columns(
                grouped, component_id="coalesce(parent, doc_id)", kept="parent IS NULL"
            ).drop("parent")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicate_groups` keeps, deduplicated on id and text."""
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_ids = groups.filter("NOT kept").select("doc_id")
    deduplicated = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    ids_are_unique = (
        groups.filter("kept").groupBy("doc_id").count().filter("count > 1").isEmpty()
    )
    return (
        deduplicated
        if ids_are_unique
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )
