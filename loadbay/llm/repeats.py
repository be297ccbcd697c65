"""Exact substring deduplication using a distributed suffix sort.

Sorting every suffix would shuffle many times the corpus size. Instead, each window of
``min_bytes`` selects an *anchor*: its substring with the smallest hash (a minimizer). Equal windows
have the same anchor at the same offset, so it is enough to sort the suffixes at anchors, in one
bucket per anchor string. There are no false negatives.

1. Count the anchors. An anchor that occurs only once cannot be part of a repeat.
2. Shuffle the rest to their buckets, each with the *chunk* of text that its windows cover.
3. Sort each bucket's suffixes, and the reversed prefixes before them. Two windows are equal if
   enough bytes match on both sides of their anchors, which the two sort orders determine.
4. Salt skewed buckets and sort each sub-bucket separately. Split its distinct chunks into smaller
   ones, whose windows have more bytes in common to use as a bucket key, and sort again.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from loadbay.llm import arrays
from loadbay.llm.suffix_sort import sort_suffixes
from loadbay.llm.tables import stored, text_or_empty
from loadbay.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    iter_text_slices,
    rebatch_by_group,
)
from loadbay.operators.sizing import broadcast_if_small
from loadbay.workspace import scratch_folder

# Rows with the same key have the same text, and therefore the same spans.
_KEY_COLUMNS = ["doc_key", "text_key"]
_ANCHOR_SCHEMA = "doc_key long, text_key long, anchor int, bucket long"
# A chunk covers [start, end) of its document, and lead is the anchor's offset within the chunk.
# Null content marks a span that is already known to repeat.
_CHUNK_SCHEMA = "doc_key long, text_key long, start int, end int, lead int, bucket long, content binary"
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Sized so that a segment's hashes fit in the CPU cache.
_SEGMENT_BYTES = 1 << 15
_CHUNKS_PER_SORT = 4096
_NARROWING = 6


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_pieces: int = 8192
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones within a document; matches never cross
    document boundaries. Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` as UTF-8 byte offsets, the ``kept`` bytes, and those bytes decoded as ``text``, with
    U+FFFD where a span split a character.

    Null text is treated as empty. Duplicate rows match each other, so all their bytes are removed
    unless the text is shorter than ``min_bytes``. Null ids are preserved, and other columns are
    dropped. ``bucket_pieces`` limits the chunks a task sorts at once and never affects the result.
    """
    if min_bytes < 1 or bucket_pieces < 4:
        raise ValueError("min_bytes must be at least 1, and bucket_pieces at least 4")
    doc_id = col("doc_id").cast("long")
    texts = docs.select(
        doc_id,
        coalesce(doc_id, lit(0)).alias("doc_key"),
        xxhash64(text_or_empty()).alias("text_key"),
        text_or_empty().cast("binary").alias("text"),
    )
    long_texts = texts.filter(F.length("text") >= min_bytes).drop("doc_id")
    with scratch_folder(docs.sparkSession, "repeats") as scratch_dir:
        repeated_spans = _find_repeated_spans(
            long_texts, min_bytes, bucket_pieces, scratch_dir
        )
        span_set = collect_set(struct("start", "end")).alias("found")
        spans = stored(repeated_spans.groupBy(_KEY_COLUMNS).agg(span_set))
    result = map_texts(
        texts.join(spans.hint("merge"), _KEY_COLUMNS, "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_repeated_spans(
    texts: DataFrame, length: int, max_chunks: int, scratch_dir: str
) -> DataFrame:
    """Return possibly overlapping spans that together cover all repeated windows."""
    is_skewed = col("count") > max_chunks
    num_salts = ceil(col("count") / max_chunks).alias("shares")
    anchors = map_partitions(texts, partial(_list_anchors, length), _ANCHOR_SCHEMA)
    location_cols = (any_value(name).alias(name) for name in (*_KEY_COLUMNS, "anchor"))
    bucket_counts = anchors.groupBy("bucket").agg(
        count("*").alias("count"), *location_cols
    )
    bucket_counts = stored(
        bucket_counts.filter((col("count") == 1) | is_skewed), scratch_dir
    )
    singletons = (
        bucket_counts.filter(~is_skewed)
        .groupBy(_KEY_COLUMNS)
        .agg(collect_list("anchor").alias("lonely"))
    )

    with_singletons = texts.join(singletons.hint("merge"), _KEY_COLUMNS, "left")
    chunks = map_partitions(
        with_singletons, partial(_extract_chunks, length), _CHUNK_SCHEMA
    )
    spans = []
    width = length - _anchor_bytes(length) + 1
    while True:
        skewed_buckets = stored(
            bucket_counts.filter(is_skewed).select("bucket", num_salts), scratch_dir
        )
        result = stored(_sort_buckets(chunks, skewed_buckets, length), scratch_dir)
        spans.append(result.filter(isnull("content")))
        if skewed_buckets.isEmpty():
            return reduce(DataFrame.union, spans)
        width = -(-width // _NARROWING)
        chunks = _split_and_rebucket(result.filter(isnotnull("content")), length, width)
        bucket_counts = chunks.groupBy("bucket").count()


def _sort_buckets(
    chunks: DataFrame, skewed_buckets: DataFrame, length: int
) -> DataFrame:
    """Return repeated spans per bucket or salted sub-bucket, plus each sub-bucket's distinct chunks."""
    salt = coalesce(
        pmod(xxhash64(*_KEY_COLUMNS, "start", "bucket"), col("shares")), lit(-1)
    )
    partitioned = (
        chunks.join(broadcast_if_small(skewed_buckets), "bucket", "left")
        .select(*chunks.columns, salt.alias("share"))
        .repartition("bucket", "share")
        .sortWithinPartitions("bucket", "share")
    )
    return map_partitions(partitioned, partial(_compare_chunks, length), _CHUNK_SCHEMA)


def _split_and_rebucket(chunks: DataFrame, length: int, width: int) -> DataFrame:
    """Split chunks into cells of ``width`` windows, and rebucket each by its windows' common bytes.

    Cells are aligned to the anchor, so equal windows still land in the same bucket.
    """
    lead = col("lead")
    cell = col("cell")
    content = col("content")
    chunk_min_lead = lead - (F.length(content) - length)
    cells = sequence((chunk_min_lead / width).cast("int"), (lead / width).cast("int"))
    max_lead = least(lead, (cell + 1) * width - 1)
    min_lead = greatest(chunk_min_lead, cell * width)
    common_bytes = substring(content, lead - cell * width + 1, length - width + 1)
    return chunks.withColumn("cell", explode(cells)).select(
        *_KEY_COLUMNS,
        (col("start") + lead - max_lead).alias("start"),
        (col("start") + lead - min_lead + length).alias("end"),
        max_lead.alias("lead"),
        xxhash64("bucket", cell, common_bytes).alias("bucket"),
        substring(content, lead - max_lead + 1, max_lead - min_lead + length).alias(
            "content"
        ),
    )


def _anchor_bytes(length: int) -> int:
    """Return the anchor size: the largest power of two up to half the window length."""
    return 1 << max(length.bit_length() - 2, 0)


def _find_anchor_runs(content: bytes, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return each anchor's document index, position and hash, and its windows' start and end."""
    anchor_bytes = _anchor_bytes(length)
    runs = [np.empty((3, 0), np.int64)]
    prev_anchor = -1
    num_candidates = length - anchor_bytes + 1
    for segment_start in range(0, len(content) - length + 1, _SEGMENT_BYTES):
        segment = content[segment_start : segment_start + _SEGMENT_BYTES + length - 1]
        hashes = np.frombuffer(segment, np.uint8).astype(np.uint64)
        covered = 1
        while covered < anchor_bytes:
            hashes = (
                hashes[:-covered] * pow(_HASH_MULTIPLIER, covered, 1 << 64)
                + hashes[covered:]
            )
            covered *= 2
        # Pack the position into the low 32 bits so that hash ties go to the leftmost anchor.
        packed = (hashes * _HASH_MULTIPLIER) >> 32 << 32
        covered = 1
        packed |= np.arange(len(packed), dtype=np.uint64)
        while step := min(covered, num_candidates - covered):
            packed = np.minimum(packed[:-step], packed[step:])
            covered = covered + step
        minimizers = packed.astype(np.int32)
        windows = np.flatnonzero(
            np.diff(minimizers, prepend=np.int32(prev_anchor - segment_start)) != 0
        )
        anchors = minimizers[windows].astype(np.int64)
        runs.append(
            [
                segment_start + windows,
                segment_start + anchors,
                hashes[anchors].view(np.int64),
            ]
        )
        prev_anchor = segment_start + int(minimizers[-1])

    windows, anchors, hashes = np.concatenate(runs, axis=1)
    doc_idx = arrays.find_item_indices(offsets, anchors)
    starts = np.maximum(windows, offsets[doc_idx])
    ends = np.minimum(
        np.append(windows + length - 1, len(content))[1:], offsets[doc_idx + 1] - 1
    )
    return np.stack([doc_idx, anchors, hashes, starts, ends])[
        :, ends - starts >= length
    ]


def _take_keys(batch: pa.RecordBatch, indices: np.ndarray) -> Columns:
    return {name: batch[name].take(indices) for name in _KEY_COLUMNS}


def _spans_to_chunks(keys: Columns, starts: np.ndarray, ends: np.ndarray) -> Columns:
    """Encode confirmed spans as null-content chunks, with synthetic bucket keys to avoid skew."""
    buckets = keys["text_key"].to_numpy() + (keys["doc_key"].to_numpy() << 20) + starts
    null_cols = {"lead": pa.nulls(len(starts)), "content": pa.nulls(len(starts))}
    return keys | null_cols | {"start": starts, "end": ends, "bucket": buckets}


def _list_anchors(length: int, batches: Batches) -> Iterator[Columns]:
    for batch in iter_text_slices(batches):
        content, offsets = arrays.flatten_bytes_with_spaces(batch["text"])
        doc_idx, anchors, hashes, _, _ = _find_anchor_runs(content, offsets, length)
        yield _take_keys(batch, doc_idx) | {
            "anchor": anchors - offsets[doc_idx],
            "bucket": hashes,
        }


def _extract_chunks(length: int, batches: Batches) -> Iterator[Columns]:
    """Yield the chunks of non-singleton anchors, deduplicated per slice before the shuffle."""
    for batch in iter_text_slices(batches):
        content, offsets = arrays.flatten_bytes_with_spaces(batch["text"])
        runs = _find_anchor_runs(content, offsets, length)
        singletons = batch["lonely"].flatten().to_numpy()
        singletons = (
            singletons + offsets[pc.list_parent_indices(batch["lonely"]).to_numpy()]
        )
        doc_idx, anchors, hashes, starts, ends = runs[
            :, ~np.isin(runs[1], singletons, kind="table")
        ]

        distinct = {}
        ranges = enumerate(zip(starts.tolist(), ends.tolist()))
        first_idx = np.fromiter(
            (distinct.setdefault(content[a:b], i) for i, (a, b) in ranges), int
        )
        distinct_idx = np.fromiter(distinct.values(), int)
        yield _take_keys(batch, doc_idx[distinct_idx]) | {
            "start": (starts - offsets[doc_idx])[distinct_idx],
            "end": (ends - offsets[doc_idx])[distinct_idx],
            "lead": (anchors - starts)[distinct_idx],
            "bucket": hashes[distinct_idx],
            "content": list(distinct),
        }
        is_duplicated = np.bincount(first_idx)[first_idx] > 1
        starts, ends = arrays.merge_spans(starts[is_duplicated], ends[is_duplicated])
        doc_idx = arrays.find_item_indices(offsets, starts)
        yield _spans_to_chunks(
            _take_keys(batch, doc_idx),
            starts - offsets[doc_idx],
            ends - offsets[doc_idx],
        )


def _compare_chunks(length: int, batches: Batches) -> Iterator[Columns]:
    for batch, groups in rebatch_by_group(
        batches, ["bucket", "share"], _CHUNKS_PER_SORT
    ):
        has_content = np.asarray(batch["content"].is_valid())
        chunks = batch.filter(has_content)
        min_lead, max_lead = _find_repeated_prefix_bounds(
            chunks, groups[has_content], length
        )
        repeated_idx = np.flatnonzero(max_lead >= 0)
        anchors = chunks["start"].to_numpy() + chunks["lead"].to_numpy()
        starts = anchors - max_lead
        ends = anchors - min_lead + length
        yield _spans_to_chunks(
            _take_keys(chunks, repeated_idx), starts[repeated_idx], ends[repeated_idx]
        )

        salted_chunks = chunks.filter(pc.greater_equal(chunks["share"], 0))
        # Deduplicate per salt: equal chunks with different salts have not been compared yet.
        dedup_keys = zip(
            *map(arrays.as_list, salted_chunks.select(["bucket", "share", "content"]))
        )
        distinct = {key: i for i, key in enumerate(dedup_keys)}
        for output in batch.filter(~has_content), salted_chunks.take(
            np.fromiter(distinct.values(), int)
        ):
            yield dict(zip(output.schema.names, output.columns))


def _find_repeated_prefix_bounds(
    chunks: pa.RecordBatch, groups: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max anchor offset over each chunk's repeated windows, or -1 if none.

    All windows of a chunk overlap, so these two bounds determine which of its bytes are covered.
    """
    content, offsets = arrays.flatten_bytes(chunks["content"])
    anchors = offsets[:-1] + chunks["lead"].to_numpy()
    size = len(content)
    forward_order, forward_lcp = sort_suffixes(content, anchors, offsets[1:], groups)
    reversed_args = content[::-1], size - anchors, size - offsets[:-1]
    backward_order, backward_lcp = sort_suffixes(*reversed_args, groups)
    backward_ranks = np.argsort(backward_order)[forward_order]

    min_lead = np.full(len(chunks), -1)
    max_lead = np.full(len(chunks), -1)
    for lead in range(backward_lcp.max(initial=-1) + 1):
        # In each sort order, anchors that match on that side of the window form a contiguous run.
        forward_run_ids = np.cumsum(forward_lcp < length - lead)
        backward_run_ids = np.cumsum(backward_lcp < lead)[backward_ranks]
        window_keys = forward_run_ids * (len(chunks) + 1) + backward_run_ids
        window_order = np.argsort(window_keys, kind="stable")
        pairs = np.flatnonzero(np.diff(window_keys[window_order]) == 0)
        repeated_idx = forward_order[window_order[np.append(pairs, pairs + 1)]]
        min_lead[repeated_idx[max_lead[repeated_idx] < 0]] = lead
        max_lead[repeated_idx] = lead
    return min_lead, max_lead


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    content, offsets = arrays.flatten_bytes_with_spaces(batch["text"])
    starts, ends = arrays.merge_spans(*arrays.flatten_spans(batch["found"], offsets))
    boundaries = np.sort(
        np.concatenate([offsets[:-1], starts, ends, offsets[1:] - 1])
    ).tolist()
    kept_bytes = b"".join(
        content[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
    )
    sizes = np.diff(offsets) - 1
    removed_sizes = np.bincount(
        arrays.find_item_indices(offsets, starts), ends - starts, len(batch)
    ).astype(np.int64)
    return {
        "n_bytes": sizes,
        "spans": arrays.group_spans_by_item(starts, ends, offsets),
        "kept": arrays.to_binary_array(
            kept_bytes, arrays.sizes_to_offsets(sizes - removed_sizes)
        ),
    }
