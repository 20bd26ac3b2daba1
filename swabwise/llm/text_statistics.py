"""Language-agnostic document statistics for text quality filtering."""

import string

import numpy as np
import pyarrow as pa

from swabwise.llm.words import (
    TokenizedTexts,
    enumerate_runs,
    ngrams,
    is_run_start,
    split_words,
)

# Byte classes, each reported as a fraction of the text's length.
_BYTE_CLASSES = {
    "letter": string.ascii_letters.encode() + bytes(range(128, 256)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "outcry": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 25
_TEXT_INDEX_SHIFT = 44


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics by name, with one finite value per text. Nulls are treated as empty."""
    words = split_words(texts)
    return _compute_byte_statistics(words) | _compute_word_statistics(words)


def compute_statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return the text statistics as a matrix with one row per text and one column per statistic."""
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _compute_byte_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    padded_sizes = np.diff(words.offsets)
    bin_indices = np.repeat(256 * np.arange(len(padded_sizes)), padded_sizes)
    bin_indices += np.frombuffer(words.data, np.uint8)
    counts = np.bincount(bin_indices, minlength=256 * len(padded_sizes)).reshape(
        -1, 256
    )
    counts[
        :, ord(" ")
    ] -= 1  # Exclude the space that tokenization appends to each text.
    frequencies = counts / np.maximum(padded_sizes - 1, 1)[:, None]
    return {
        "bytes": padded_sizes - 1.0,
        "byte_entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        ),
    } | {
        f"{byte_class}_share": frequencies[:, list(codes)].sum(axis=1)
        for byte_class, codes in _BYTE_CLASSES.items()
    }


def _compute_word_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    num_texts = len(words.counts)
    denominator = np.maximum(words.counts, 1)
    text_indices, positions = enumerate_runs(words.counts)
    lengths = words.ends - words.starts
    trigrams = ngrams(words, 3)
    word_repeats, max_word_repeats = _count_repetitions(
        words.hashes, text_indices, num_texts
    )
    trigram_repeats, max_trigram_repeats = _count_repetitions(
        trigrams.hashes, trigrams.owners, num_texts
    )

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, num_texts) / denominator

    return {
        "words": words.counts.astype(float),
        "mean_word_bytes": mean_per_text(lengths),
        "one_byte_word_share": mean_per_text(lengths == 1),
        "short_word_share": mean_per_text(lengths <= _SHORT_WORD_BYTES),
        "long_word_share": mean_per_text(lengths >= _LONG_WORD_BYTES),
        "stutter_share": mean_per_text(~is_run_start(words.hashes) & (positions > 0)),
        "repeated_word_share": word_repeats / denominator,
        "top_word_share": max_word_repeats / denominator,
        "repeated_phrase_share": trigram_repeats / denominator,
        "top_phrase_share": max_trigram_repeats / denominator,
    }


def _count_repetitions(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-item repeat counts, excluding first occurrences."""
    keys = text_indices.astype(np.uint64) << _TEXT_INDEX_SHIFT | hashes >> (
        64 - _TEXT_INDEX_SHIFT
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    key_text_indices = (unique_keys >> _TEXT_INDEX_SHIFT).astype(np.intp)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, key_text_indices, counts - 1)
    return np.bincount(key_text_indices, counts - 1, num_texts), max_repeats
