"""Word shingling and MinHash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loadbay.llm import arrays

_WHITE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word shingle, including duplicates, and each text's offsets.

    Words are lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words produces one shingle, and a text without words produces none.
    """
    content, offsets = arrays.flatten_bytes_with_spaces(pc.utf8_lower(texts))
    words, _, _ = arrays.split_at_spaces(content.translate(_WHITE_SPACE), offsets)
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, arrays.as_list(words.vocabulary)), np.uint64
    )
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded = np.insert(
        vocab_hashes[words.codes], np.repeat(words.bounds[1:], padding), 0
    )

    hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        hashes = _mix_hashes(hashes + padded[i : i + len(hashes)])
    shingle_counts = np.maximum(word_counts + padding - shingle_size + 1, 0)
    starts = arrays.sizes_to_offsets(word_counts + padding)[:-1]
    return hashes[
        arrays.expand_ranges(starts, shingle_counts)
    ], arrays.sizes_to_offsets(shingle_counts)


def min_hashes(hashes: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """Return a MinHash signature of ``count`` values per text.

    Two texts match on each value with probability equal to their Jaccard similarity. All bits of a
    value are equally random. Texts without shingles get zeros.
    """
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    hashes32 = (hashes >> 32).astype(np.uint32)
    seeds = _mix_hashes(_mix_hashes(np.arange(1, count + 1, dtype=np.uint64)))
    minima = np.empty((count, len(starts)), np.uint32)
    permuted = np.empty_like(hashes32)
    for row, multiplier in zip(minima, seeds.astype(np.uint32) | 1):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(has_shingles), count), np.uint64)
    signatures[has_shingles] = _mix_hashes(_mix_hashes(minima.T + seeds))
    return signatures


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * 0x9E3779B97F4A7C15
    return mixed ^ (mixed >> 32)
