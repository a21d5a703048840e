"""ProbMinHash sketches of weighted sets, and the probability Jaccard similarity that they estimate.

Based on Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity", IEEE TKDE 2020.
"""

from __future__ import annotations

import numpy as np

from mastwatch.llm.arrays import RaggedArray, splitmix64


def compute_signatures(
    elements: RaggedArray, weights: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute a signature of ``num_registers`` bytes for each set of distinct 64-bit ``elements``.

    Each element generates arrivals from a Poisson process whose rate is its weight, and each arrival is assigned
    to a random register. A register stores a one-byte hash of its earliest arrival, so two sets match in a register
    with probability :func:`probability_jaccard`, and otherwise collide with probability 1/256. Sampling stops for
    an element once its arrival time reaches the maximum over its set's registers, which in a large set happens
    after the first arrival. An empty set has an all-zero signature.
    """
    min_times = np.full(len(elements) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint8)
    seeds = elements.values
    set_ids = elements.owners
    last_times = np.zeros(len(weights))
    num_arrivals = 0
    while len(seeds):
        # Small sets need hundreds of arrivals per element, so later iterations sample them in batches.
        batch_size = 1 + num_arrivals // 3
        hashes = splitmix64(
            seeds
            + np.arange(num_arrivals, num_arrivals + batch_size, dtype=np.uint64)[
                :, None
            ]
        )
        # Hash layout: 36 bits for the inter-arrival time, 20 for the register index and 8 for the signature byte.
        intervals = -np.log(
            ((hashes >> np.uint64(28)).view(np.int64) + 0.5) / (1 << 36)
        )
        register_idx = set_ids * num_registers + (
            (hashes.view(np.int64) >> 8 & 0xFFFFF) * num_registers >> 20
        )
        times = (
            last_times
            + (intervals.cumsum(axis=0) if batch_size > 1 else intervals) / weights
        )

        np.minimum.at(min_times, register_idx.ravel(), times.ravel())
        is_earliest = times == min_times[register_idx]
        signatures[register_idx[is_earliest]] = hashes[is_earliest].astype(np.uint8)
        active = times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[set_ids]
        seeds = seeds[active]
        set_ids = set_ids[active]
        weights = weights[active]
        last_times = times[-1, active]
        num_arrivals += batch_size
    return signatures.reshape(-1, num_registers)


def probability_jaccard(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Compute the exact similarity of two non-empty weighted sets, each given as sorted distinct elements.

    The similarity is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the shared elements ``i``. With equal
    weights it reduces to standard Jaccard similarity. Sorting by ``x / y`` turns the inner sums into cumulative sums.
    """
    indices = np.searchsorted(other_elements[:-1], elements)
    is_shared = other_elements[indices] == elements
    x = weights[is_shared]
    y = other_weights[indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = weights.sum() - x.cumsum()
    y_prefix_sum = other_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
