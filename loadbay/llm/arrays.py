"""Flat array representations of texts, words and spans, for code that runs on executors.

``offsets`` always holds each item's start index in a flat array, followed by the array's length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


class DictionaryEncodedWords(NamedTuple):
    """The words in a batch of texts, encoded as indices into a vocabulary of distinct words."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Compute the offsets of contiguous items from their sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand each range into its positions and concatenate the results."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def flatten_bytes_with_spaces(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Like :func:`flatten_bytes`, but append a space to each text to separate it from the next."""
    values = texts.cast(pa.binary()).fill_null(b"")
    return flatten_bytes(pc.binary_join_element_wise(values, b"", b" "))


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from data and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Group flat values into an Arrow list array with one list per item."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_before(
    data: bytes, offsets: np.ndarray, split_mask: np.ndarray
) -> DictionaryEncodedWords:
    """Split texts before each byte flagged in ``split_mask``, without dropping any bytes."""
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    split_offsets = np.flatnonzero(split_mask)
    encoded = to_binary_array(data, split_offsets).dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(split_offsets, offsets),
    )


def split_at_spaces(
    data: bytes, offsets: np.ndarray
) -> tuple[DictionaryEncodedWords, np.ndarray, np.ndarray]:
    """Split space-terminated texts into words, and return them with their start and end offsets."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    words = to_binary_array(data.translate(None, b" "), sizes_to_offsets(ends - starts))
    encoded = words.dictionary_encode()
    word_offsets = np.searchsorted(boundaries, offsets) // 2
    return (
        DictionaryEncodedWords(
            encoded.dictionary, encoded.indices.to_numpy(), word_offsets
        ),
        starts,
        ends,
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def group_spans_by_item(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans of a flat array into one list of relative ``(start, end)`` per item."""
    item_starts = offsets[find_item_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - item_starts, ends - item_starts], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def flatten_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-item spans to flat array positions. Inverse of :func:`group_spans_by_item`."""
    item_starts = np.repeat(
        offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = spans.flatten().flatten()
    return item_starts + starts.to_numpy(), item_starts + ends.to_numpy()
