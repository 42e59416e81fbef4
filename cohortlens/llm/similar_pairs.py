"""Find similar documents within a tile: filter candidates by sketch, then verify them on full shingle sets.

A tile is a bounded batch of rows. Its ``left`` rows are compared with the ``right`` rows that have
a greater ``side``; rows with the same side are already known to be connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortlens.llm.set_sketch import estimate_jaccard
from cohortlens.llm.shingles import encode_shingles


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Documents are linked if their shingles of ``shingle_words`` words have a Jaccard similarity of at least
    ``min_percent`` percent. They are compared if they match in one of ``n_bands`` bands of ``band_registers``
    registers, unless the sketch estimate is more than ``max_doubt`` standard deviations below the threshold.
    With the defaults, the false negative rate is about three in a million for pairs right at the threshold,
    and less than one in a trillion at 90% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_registers: int = 5
    max_doubt: float = 5.0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_registers) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError("Sizes must be positive, and min_percent from 1 to 100.")

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_registers


def _iter_candidate_matches(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left row index with its candidate matches, in descending order of estimated similarity."""
    sizes, sides, is_left, is_right = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("n_shingles", "side", "left", "right")
    )
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    threshold = similarity.min_percent / 100
    n_registers = similarity.n_registers
    # Hoeffding's inequality rules out pairs with fewer equal registers, which avoids computing their likelihood.
    min_equal = threshold * n_registers - similarity.max_doubt * n_registers**0.5 / 2

    for row in np.flatnonzero(is_left):
        is_similar_size = 100 * np.minimum(
            sizes, sizes[row]
        ) >= similarity.min_percent * np.maximum(sizes, sizes[row])
        others = np.flatnonzero(is_right & (sides > sides[row]) & is_similar_size)
        others = others[(registers[others] == registers[row]).sum(axis=1) >= min_equal]
        if len(others):
            estimates, z_scores = estimate_jaccard(
                registers[row], sizes[row], registers[others], sizes[others], threshold
            )
            order = np.argsort(-estimates, kind="stable")
            candidates = others[order][z_scores[order] <= similarity.max_doubt]
            if len(candidates):
                yield row, candidates


def rows_worth_verifying(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Filter a tile to the rows that belong to a candidate pair. Only their texts need to be fetched."""
    is_candidate = np.zeros(len(tile), bool)
    for row, candidates in _iter_candidate_matches(tile, similarity):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.filter(is_candidate)


def verified_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity on ``text`` and return a spanning forest of the matches.

    The result has fewer edges than the tile has rows.
    """
    shingle_sets = encode_shingles(tile["text"].to_pylist(), similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["side"].to_numpy().copy()
    shingle_mask = np.zeros(sizes.sum(), np.int32)
    links: dict[str, list[int]] = {"doc_id": [], "other_id": []}

    for row, candidates in _iter_candidate_matches(tile, similarity):
        shingle_mask[shingle_sets[row]] = 1
        # Verify the best candidate on its own first: linking it often connects all the others.
        for others in (candidates[:1], candidates[1:]):
            others = others[components[others] != components[row]]
            if not len(others):
                continue
            hits = shingle_mask[
                np.concatenate([shingle_sets[other] for other in others])
            ]
            n_shared = np.add.reduceat(
                hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64
            )
            for other in others[
                100 * n_shared
                >= similarity.min_percent * (sizes[row] + sizes[others] - n_shared)
            ]:
                if components[other] != components[row]:
                    components[components == components[other]] = components[row]
                    links["doc_id"].append(doc_ids[row])
                    links["other_id"].append(doc_ids[other])
        shingle_mask[shingle_sets[row]] = 0
    return pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in links.items()}
    )
