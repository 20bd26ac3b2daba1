"""Greedy string tiling of two token sequences with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from swabwise.llm.words import karp_rabin, counts_to_offsets


class Tile(NamedTuple):
    """A contiguous token match between a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to length `min_match`.

    Tiles never overlap and may appear in any order. Ties are broken by earliest pattern position,
    then earliest text position. Each scan finds matches of at least the search length, which is
    halved between scans, so long matches are marked before short ones are considered.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)

    def find_unmarked_matches(
        p: int, t: int, length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (-length, p, t) heap entries for the unmarked matches along a diagonal segment."""
        pattern_span = slice(p, p + length)
        text_span = slice(t, t + length)
        match_mask = (
            (pattern[pattern_span] == text[text_span])
            & pattern_unmarked[pattern_span]
            & text_unmarked[text_span]
        )
        run_bounds = np.flatnonzero(
            np.diff(match_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        return (
            (start - end, p + start, t + start)
            for start, end in run_bounds.tolist()
            if end - start >= search_length
        )

    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match and pattern_unmarked.sum() >= min_match:
        heap = []
        pattern_windows = _hash_unmarked_windows(
            pattern, pattern_unmarked, search_length
        )
        for offset in _find_matching_diagonals(
            pattern_windows, _hash_unmarked_windows(text, text_unmarked, search_length)
        ):
            p, t = max(-offset, 0), max(offset, 0)
            heap += find_unmarked_matches(p, t, min(len(pattern) - p, len(text) - t))
        heapq.heapify(heap)
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            pattern_span, text_span = slice(p, p - neg_length), slice(t, t - neg_length)
            if pattern_unmarked[pattern_span].all() and text_unmarked[text_span].all():
                pattern_unmarked[pattern_span] = text_unmarked[text_span] = False
                tiles.append(Tile(p, t, -neg_length))
            else:
                for submatch in find_unmarked_matches(p, t, -neg_length):
                    heapq.heappush(heap, submatch)
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _find_matching_diagonals(
    pattern_windows: Iterator[tuple[int, int]], text_windows: Iterator[tuple[int, int]]
) -> set[int]:
    """Return the offsets (text start - pattern start) of (start, hash) windows with equal hashes."""
    starts_by_hash = defaultdict(list)
    for p, window_hash in pattern_windows:
        starts_by_hash[window_hash].append(p)
    return {
        t - p
        for t, window_hash in text_windows
        for p in starts_by_hash.get(window_hash, ())
    }


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    prefix_sums = counts_to_offsets(unmarked)
    starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
    return zip(starts.tolist(), karp_rabin(tokens, starts, starts + length).tolist())
