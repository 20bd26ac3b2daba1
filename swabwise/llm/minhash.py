"""MinHash signatures and blockwise comparison with Bayesian pruning.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012): a pair is dropped as soon as the
hashes compared so far make reaching the threshold too unlikely, and is never accepted on an estimate.
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swabwise.llm.words import (
    enumerate_runs,
    ngrams,
    counts_to_offsets,
    splitmix64_mix,
    split_words,
)

_SHINGLES_PER_BATCH = 8192


@dataclass(frozen=True)
class JoinSpec:
    """Settings for the Jaccard similarity join.

    Two texts match if their shingles of `shingle_words` words have a Jaccard similarity of at least
    `threshold`. Candidate pairs collide in at least one of `bands` bands of `band_values` MinHash
    values. Signatures are then compared `step` values at a time, and a pair is pruned once its
    posterior probability of reaching the threshold falls below `tolerance`. With the defaults, the
    false negative rate is under one in a million at the threshold and far lower above it. A lower
    threshold needs fewer values per band.

    Each task compares two blocks, each limited to roughly `block_texts` texts or `block_shingles`
    shingles. These limits only affect how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 4
    step: int = 16
    tolerance: float = 1e-7
    block_texts: int = 512
    block_shingles: int = 400_000
    seed: int = 42

    @property
    def values(self) -> int:
        """Number of MinHash values in a signature."""
        return self.bands * self.band_values

    def pruning_plan(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count for each pruning step."""
        plan = []
        for start in range(0, self.values, self.step):
            end = min(start + self.step, self.values)
            min_matches = sum(
                prob < self.tolerance
                for prob in compute_posteriors(end, self.threshold)
            )
            plan.append((slice(start, end), min(min_matches, end)))
        return plan


class Block(NamedTuple):
    """Signatures and shingle sets for a batch of texts. Text i has shingles[bounds[i]:bounds[i+1]]."""

    signatures: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray


def compute_posteriors(num_compared: int, threshold: float) -> list[float]:
    """Return P(Jaccard >= threshold) for each match count from 0 through `num_compared`.

    With a uniform prior, the posterior after m matches in n comparisons is Beta(m + 1, n - m + 1).
    Its upper tail equals the binomial CDF at m for n + 1 trials with success probability `threshold`.
    """
    trials = num_compared + 1
    return list(
        accumulate(
            math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(trials)
        )
    )


def hash_shingles(texts: pa.Array, spec: JoinSpec) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased shingles, in order, and the shingle count per text."""
    shingles = ngrams(
        split_words(pc.utf8_lower(texts)), spec.shingle_words, keep_short=True
    )
    return shingles.hashes, np.bincount(shingles.owners, minlength=len(texts))


def signatures(shingles: np.ndarray, counts: np.ndarray, spec: JoinSpec) -> np.ndarray:
    """Compute the (text, permutation) MinHash matrix, with one random odd multiplier per permutation."""
    multipliers = np.random.default_rng(spec.seed).integers(
        0, 2**32, spec.values, np.uint32
    )
    hashes = shingles.astype(np.uint32) | 1
    nonempty = np.flatnonzero(counts)
    offsets = counts_to_offsets(counts)[nonempty]
    result = np.zeros((len(counts), spec.values), np.uint32)
    result[nonempty] = np.transpose(
        [np.minimum.reduceat(hashes * m, offsets) for m in multipliers | 1]
    )
    return result


def compute_band_keys(signature_matrix: np.ndarray, spec: JoinSpec) -> np.ndarray:
    """Return a 64-bit key per (text, band), seeded with the band index to distinguish bands."""
    keys = splitmix64_mix(np.arange(1, spec.bands + 1, dtype=np.uint64))
    for offset in range(spec.band_values):
        keys = splitmix64_mix(keys + signature_matrix[:, offset :: spec.band_values])
    return keys


def find_candidate_pairs(
    block: Block, left: np.ndarray, right: np.ndarray, spec: JoinSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of `left` and `right` texts that share at least one band key."""
    collisions = np.zeros((len(left), len(right)), bool)
    for keys in compute_band_keys(block.signatures, spec).T:
        collisions |= keys[left, None] == keys[right]
    rows, columns = np.nonzero(collisions)
    return left[rows], right[columns]


def prune_candidate_pairs(
    block: Block, a: np.ndarray, b: np.ndarray, plan: list[tuple[slice, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs that pass every step of the pruning plan."""
    match_counts = np.zeros(len(a), np.int64)
    for signature_slice, min_matches in plan:
        hashes = np.ascontiguousarray(block.signatures[:, signature_slice])
        match_counts += np.count_nonzero(
            hashes.take(a, axis=0) == hashes.take(b, axis=0), axis=1
        )
        keep_mask = match_counts >= min_matches
        a = a[keep_mask]
        b = b[keep_mask]
        match_counts = match_counts[keep_mask]
    return a, b


def exact_jaccard(block: Block, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity by multiplying text-by-shingle incidence matrices."""
    sizes = np.diff(block.bounds)
    (left, row), (right, column) = (
        np.unique(side, return_inverse=True) for side in (a, b)
    )
    text_ids = np.concatenate([left, right])
    text_rows, offsets = enumerate_runs(sizes[text_ids])
    _, codes = np.unique(
        block.shingles[block.bounds[text_ids][text_rows] + offsets], return_inverse=True
    )
    in_left, in_right = np.zeros((2, len(codes)), bool)
    in_left[codes[text_rows < len(left)]] = in_right[codes[text_rows >= len(left)]] = (
        True
    )
    in_both = in_left & in_right
    text_rows = text_rows[in_both[codes]]
    codes = (np.cumsum(in_both) - 1)[codes[in_both[codes]]]

    intersection_sizes = np.zeros(len(a))
    for batch_start in range(0, in_both.sum(), _SHINGLES_PER_BATCH):
        batch_size = min(_SHINGLES_PER_BATCH, in_both.sum() - batch_start)
        in_batch = (codes >= batch_start) & (codes < batch_start + batch_size)
        incidence = np.zeros((len(text_ids), batch_size), np.float32)
        incidence[text_rows[in_batch], codes[in_batch] - batch_start] = 1
        intersection_sizes += (incidence[: len(left)] @ incidence[len(left) :].T)[
            row, column
        ]
    return intersection_sizes / (sizes[a] + sizes[b] - intersection_sizes)
