"""Brute-force reference implementations of the operators."""

import re
from itertools import combinations, product


def tokenize(text):
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, window_size):
    """Return every window of `window_size` consecutive items."""
    return [
        tuple(items[start : start + window_size])
        for start in range(len(items) - window_size + 1)
    ]


def find_repeated_positions(sequences, window_size, counts=lambda window: True):
    """Return, for each sequence in order, the positions covered by a previously seen window."""
    seen, result = set(), []
    for items in sequences:
        covered = set()
        for start, window in enumerate(sliding_windows(items, window_size)):
            if window in seen and counts(window):
                covered.update(range(start, start + window_size))
            seen.add(window)
        result.append(covered)
    return result


def jaccard_links(texts, threshold=0.8, shingle_size=5):
    """Return the Jaccard similarities at or above `threshold`, keyed by pair of text indices."""
    tokenized = [words((text or "").lower()) for text in texts]
    shingles = {
        i: set(sliding_windows(tokens, min(shingle_size, len(tokens))))
        for i, tokens in enumerate(tokenized)
        if tokens
    }
    scores = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(shingles, 2)
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def greedy_string_tiling(pattern, text, min_match):
    """Return disjoint (pattern start, text start, length) tiles, longest first, down to `min_match`."""
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p, t):
        length = 0
        while p + length < len(pattern) and t + length < len(text):
            if pattern[p + length] is None or pattern[p + length] != text[t + length]:
                break
            length += 1
        return length

    while pattern and text:
        p, t = max(
            product(range(len(pattern)), range(len(text))),
            key=lambda starts: match_length(*starts),
        )
        length = match_length(p, t)
        if length < min_match:
            break
        tiles.append((p, t, length))
        pattern[p : p + length] = text[t : t + length] = [None] * length
    return tiles


def water_filling(sizes, weights, volume, max_rate):
    """Allocate per-source targets by weight, capping at `max_rate` and redistributing the excess."""
    targets, remaining_budget = {}, volume * sum(sizes.values())
    active_sources = {source for source in sizes if weights[source] > 0}
    while active_sources:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in active_sources
        )
        capped_sources = {
            s
            for s in active_sources
            if budget_per_weight * weights[s] > max_rate * sizes[s]
        }
        if not capped_sources:
            targets |= {
                source: budget_per_weight * weights[source] for source in active_sources
            }
            break
        targets |= {source: max_rate * sizes[source] for source in capped_sources}
        remaining_budget -= sum(targets[source] for source in capped_sources)
        active_sources -= capped_sources
    return dict.fromkeys(sizes, 0) | targets
