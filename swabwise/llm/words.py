"""Splitting and hashing the words of a whole Arrow batch at once, for use inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Translation tables that turn the bytes of a word into 1 and all other bytes into 0.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

BLOCK_BYTES = 1 << 19
_BYTES_PER_ROW = 128
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The words of several texts in one sequence; text i has those from bounds[i] to bounds[i+1].

    `starts` and `ends` locate the words in `data`, and `offsets` locates the texts.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


class NGrams(NamedTuple):
    """Runs of consecutive words: the hash of each, its text and its first word within that text."""

    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `block_bytes`, to bound working memory."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    firsts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // block_bytes))
    return (
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(texts)])
    )


def map_blocks(
    work: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array
) -> pa.Array:
    """Apply `work` to each block of the texts and of the arrays beside them."""
    parts = list(iter_block_slices(texts)) or [slice(0, 0)]
    return pa.concat_arrays(
        [work(*[array[part] for array in (texts, *others)]) for part in parts]
    )


def encode_utf8(texts: pa.Array, ending: bytes = b"") -> tuple[bytes, np.ndarray]:
    """The bytes of all texts, each followed by `ending`, and their offsets. Null is empty."""
    nothing = pa.scalar(b"", pa.large_binary())
    ending = pa.scalar(ending, pa.large_binary())
    values = texts.cast(pa.large_binary()).fill_null(nothing)
    joined = pc.binary_join_element_wise(values, ending, nothing)
    offsets = counts_to_offsets(pc.binary_length(joined).to_numpy())
    return joined.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> TokenizedTexts:
    """Find the words of all texts and hash each, whole, to 64 bits."""
    data, offsets = encode_utf8(texts, b" ")
    inside = np.frombuffer(data.translate(word_bytes), bool)
    starts, ends = (
        np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T.copy()
    )
    hashes = _hash_bytes(data, starts, ends - starts)
    return TokenizedTexts(
        data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets)
    )


def ngrams(words: TokenizedTexts, length: int, keep_short: bool = False) -> NGrams:
    """Every run of `length` words within a text; with `keep_short`, a shorter text is one run."""
    lengths = np.clip(words.counts, 1 if keep_short else length, length)
    owners, places = enumerate_runs(np.maximum(words.counts - lengths + 1, 0))
    firsts = words.bounds[owners] + places
    return NGrams(
        karp_rabin(words.hashes, firsts, firsts + lengths[owners]), owners, places
    )


def karp_rabin(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The running polynomial hash of each values[start:end], in constant time for each."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return splitmix64_mix(
        (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(values))[starts]
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection in which every bit affects every other."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these lengths: its run and its place in that run."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of integers as an Arrow list array. Unsigned values keep their bits."""
    signed = values.view(f"i{values.itemsize}")
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), signed)


def unpack_binary_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers that the values of a binary column hold, in one sequence."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time. Most words need only the first load."""
    loads = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def hash_piece(at: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        piece = loads[at] & _LOW_BYTES[np.minimum(bytes_left, 8)]
        return splitmix64_mix(splitmix64_mix(piece) + bytes_left.view(np.uint64))

    hashes = hash_piece(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    owners, places = enumerate_runs((lengths[long_words] - 1) // 8)
    word = long_words[owners]
    skipped = 8 * (places + 1)
    np.add.at(hashes, word, hash_piece(starts[word] + skipped, lengths[word] - skipped))
    return hashes
