"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each task streams its documents through a fixed number of open sequence buffers. A document goes
into the buffer with the tightest fit; if it fits none, the fullest buffer is flushed to make room
for a new one. No text or token IDs are shuffled, except for buffers still open when a task ends.
These leftovers are combined across tasks and repacked in order of decreasing chunk length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, chain, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, inline, substring

from loadbay.llm.tables import select_id_and_text, stored
from loadbay.llm.tasks import Batches, Columns, map_partitions, iter_text_slices
from loadbay.llm.tokenizing import ID_TYPE, Encoder

_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>,
    ids binary, is_leftover boolean"""
_SEQUENCES_PER_BATCH = 64
_LEFTOVERS_PER_TASK = 1024
# A sequence_id is the partition ID followed by a 32-bit sequence counter. This flag bit
# distinguishes sequences built from merged leftovers from those built in the first pass.
_MERGED = 1 << 62


class DocumentChunk(NamedTuple):
    """All or part of a document, contained in a single sequence."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class SequenceBuffer:
    """Accumulates the chunks of one sequence and tracks its remaining capacity."""

    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)
    is_leftover: bool = False


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 4096,
    open_windows: int = 64,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, using each token exactly once.

    Each row has a unique ``sequence_id``, ``n_tokens``, the unpadded token ``ids`` (little-endian
    uint32) and their source chunks in ``pieces``. Each document ends with ``end_id`` and is split
    only if it exceeds the sequence length. Null or empty text produces only ``end_id``. Duplicate
    rows and null document IDs are packed normally, and other columns are dropped.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be at least 1")
    encoder = Encoder(tokenizer_path, end_id)
    pack_chunks = partial(best_fit, length=length, open_windows=open_windows)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        return _sequences_to_batches(
            pack_chunks(_chunk_documents(batches, encoder, length)), first_id=0
        )

    def merge_leftovers(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        return _sequences_to_batches(
            pack_chunks(DocumentChunk(**row) for row in rows), first_id=_MERGED
        )

    sequences = stored(
        map_partitions(select_id_and_text(docs), pack_partition, _SEQUENCE_SCHEMA)
    )
    leftovers = sequences.filter("is_leftover")
    leftover_chunks = (
        explode_sequence_chunks(leftovers)
        .repartition(leftovers.count() // _LEFTOVERS_PER_TASK + 1)
        .sortWithinPartitions(desc("length"), "sequence_id", "offset")
        .select(*DocumentChunk._fields)
    )
    merged = map_partitions(leftover_chunks, merge_leftovers, _SEQUENCE_SCHEMA)
    return sequences.filter(~col("is_leftover")).union(merged).drop("is_leftover")


def explode_sequence_chunks(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk, with its ``offset`` in the sequence and its token ``ids``.

    ``start`` is the chunk's token offset in its document, and ``doc_tokens`` is the document's
    total token count.
    """
    bytes_per_token = ID_TYPE.itemsize
    token_ids = substring(
        "ids", col("offset") * bytes_per_token + 1, col("length") * bytes_per_token
    )
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", token_ids
    )


def best_fit(
    pieces: Iterable[DocumentChunk], length: int, open_windows: int
) -> Iterator[SequenceBuffer]:
    """Yield packed buffers as they close, then any still open. Ties go to the older buffer."""
    remaining_capacity = attrgetter("room")
    buffers: list[SequenceBuffer] = []
    for chunk in pieces:
        best_idx = bisect_left(buffers, chunk.length, key=remaining_capacity)
        buffer = (
            buffers.pop(best_idx) if best_idx < len(buffers) else SequenceBuffer(length)
        )
        buffer.pieces.append(chunk)
        buffer.room -= chunk.length
        if buffer.room == 0:
            yield buffer
            continue
        if len(buffers) == open_windows:
            yield buffers.pop(0)
        insort(buffers, buffer, key=remaining_capacity)
    for buffer in buffers:
        buffer.is_leftover = True
        yield buffer


def _chunk_documents(
    batches: Batches, encoder: Encoder, length: int
) -> Iterator[DocumentChunk]:
    for batch in iter_text_slices(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        offsets = offsets.tolist()
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for start in range(doc_start, doc_end, length):
                chunk_tokens = token_ids[start : min(start + length, doc_end)].astype(
                    ID_TYPE
                )
                yield DocumentChunk(
                    doc_id,
                    start - doc_start,
                    len(chunk_tokens),
                    doc_end - doc_start,
                    chunk_tokens.tobytes(),
                )


def _sequences_to_batches(
    buffers: Iterator[SequenceBuffer], first_id: int
) -> Iterator[Columns]:
    def build_chunk_metadata(buffer: SequenceBuffer) -> list[tuple]:
        offsets = accumulate((chunk.length for chunk in buffer.pieces), initial=0)
        return [(*chunk[:-1], offset) for chunk, offset in zip(buffer.pieces, offsets)]

    next_id = first_id + (TaskContext.get().partitionId() << 32)
    while batch := list(islice(buffers, _SEQUENCES_PER_BATCH)):
        yield {
            "sequence_id": pa.array(range(next_id, next_id + len(batch))),
            "n_tokens": [
                sum(chunk.length for chunk in buffer.pieces) for buffer in batch
            ],
            "pieces": [build_chunk_metadata(buffer) for buffer in batch],
            "ids": [b"".join(chunk.ids for chunk in buffer.pieces) for buffer in batch],
            "is_leftover": [buffer.is_leftover for buffer in batch],
        }
        next_id += len(batch)
