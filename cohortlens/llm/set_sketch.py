"""SetSketch (Ertl, 2021): one byte per register, mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates a sequence of exponentially spaced points, each assigned to a random register.
A register stores the logarithm of its minimum point, quantised to an integer.
"""

from collections.abc import Sequence

import numpy as np

BASE = 1.125

# At this rate, one-byte registers cover cardinalities from one to a billion.
_RATE = 20.0
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LIKELIHOOD_STEPS = np.linspace(0, 1, 51)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers in which every bit affects all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sketch_sets(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    An element is dropped as soon as its points are too large to update any register, so a large set costs
    about one point per element regardless of the number of registers.
    """
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    min_points = np.full((len(sets), n_registers), np.inf)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + max(n_drawn // 2, 1), dtype=np.uint64)
        bits = mix(elements + _GOLDEN_GAMMA * draws[:, None])
        points = last_points - np.log(((bits >> np.uint64(32)) + 0.5) / 2**32).cumsum(
            axis=0
        )
        registers = (
            (bits & np.uint64(2**32 - 1)) * np.uint64(n_registers) >> np.uint64(32)
        ).astype(np.intp)
        np.minimum.at(
            min_points.ravel(),
            (set_indices * n_registers + registers).ravel(),
            points.ravel(),
        )
        is_active = points[-1] < min_points.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_points = points[-1][is_active]
        n_drawn += len(draws)
    return np.clip(
        np.floor(1 - np.log(min_points / (_RATE * n_registers)) / np.log(BASE)), 0, 255
    ).astype(np.uint8)


def merge(registers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(registers, others)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    others: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum-likelihood Jaccard estimates between one non-empty set and several others, with z-scores.

    The likelihood is based on the counts of greater, smaller and equal registers, given both set sizes. The z-score,
    derived from the likelihood ratio, is the number of standard deviations an estimate falls below ``threshold``.
    """
    n_greater, n_smaller = (
        (mask.sum(axis=1, keepdims=True))
        for mask in (registers > others, registers < others)
    )
    size_fraction = (size / (size + other_sizes))[:, None]
    max_similarity = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
        :, None
    ]
    similarities = np.hstack(
        [max_similarity * _LIKELIHOOD_STEPS, np.minimum(max_similarity, threshold)]
    )

    def compute_p_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
        return np.maximum(
            -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-9
        )

    p_greater = compute_p_greater(size_fraction - (1 - size_fraction) * similarities)
    p_smaller = compute_p_greater(1 - size_fraction - size_fraction * similarities)
    n_equal = len(registers) - n_greater - n_smaller
    p_equal = np.maximum(1 - p_greater - p_smaller, 1e-9)
    log_likelihoods = (
        n_greater * np.log(p_greater)
        + n_smaller * np.log(p_smaller)
        + n_equal * np.log(p_equal)
    )
    estimates = similarities[np.arange(len(others)), log_likelihoods.argmax(axis=1)]
    z_scores = np.sqrt(2 * (log_likelihoods.max(axis=1) - log_likelihoods[:, -1]))
    return estimates, np.where(estimates < threshold, z_scores, 0.0)
