"""Binary storage for token IDs, with Elias-Fano encoded document offsets.

A store is a folder of ``.tokens`` files and a Parquet ``manifest`` that defines their order. Each
file is little-endian and contains these sections:

1. concatenated token IDs, 2 or 4 bytes each, so that a trainer can memory-map them directly;
2. document offsets, from 0 to the token count, Elias-Fano encoded;
3. ``doc_id`` deltas relative to the first ``doc_id``, also Elias-Fano encoded;
4. a footer with the section sizes.

Each task attempt writes uniquely named files, and Spark commits the manifest rows of only one
attempt per task, so orphaned files from a lost executor are never read.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from loadbay import filesystem
from loadbay.llm import elias_fano
from loadbay.llm.arrays import sizes_to_offsets, to_binary_array
from loadbay.llm.tables import select_id_and_text
from loadbay.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slices_by_size,
    iter_text_slices,
)
from loadbay.llm.tokenizing import ID_TYPE, Encoder

_MAGIC = b"LBTOKEF1"
# First doc_id; byte sizes of the token ID, offset and doc_id sections; bytes per token ID; magic.
_FOOTER = struct.Struct("<qQIIB8s")
_MANIFEST_SCHEMA = "task int, number int, file string, n_docs long, n_tokens long"
_FILE_DOCS = 1 << 20
_READ_DOCS, _READ_TOKENS = 8192, 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenize each document, append ``end_id``, and write the IDs in ascending ``doc_id`` order.

    ``folder`` must be new or empty, and accessible to the executors through ``pyarrow.fs``. Files
    roll over soon after reaching ``file_tokens`` tokens; documents are never split. Null or empty
    text is stored as just ``end_id``. Null ``doc_id`` values sort first, and rows with a duplicate
    ``doc_id`` are all stored, ordered by text hash. Other columns are dropped, and empty input
    produces a store with no token files.
    """
    spark = docs.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(
        _write_files,
        _resolve_uri(spark, folder),
        Encoder(tokenizer_path, end_id),
        file_tokens,
    )
    map_partitions(sorted_df, write, _MANIFEST_SCHEMA).write.parquet(
        filesystem.join(folder, "manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with its ``n_docs``, ``n_tokens`` and global ``start`` token offset."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        filesystem.join(folder, "manifest")
    )
    end = F.sum("n_tokens").over(Window.orderBy("task", "number"))
    return manifest_df.select(
        "file", "n_docs", "n_tokens", (end - col("n_tokens")).alias("start")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, regardless of their width on disk.
    """
    manifest_df = read_manifest(spark, folder)
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    read = partial(_read_files, _resolve_uri(spark, folder))
    return map_partitions(
        partitioned_df, read, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access document reader for an open file, such as ``pyarrow.memory_map(path)``."""

    def __init__(self, source: pa.NativeFile):
        footer = source.read_at(_FOOTER.size, max(source.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        self._first_id, ids_size, offsets_size, doc_ids_size, width, _ = _FOOTER.unpack(
            footer
        )
        self._source = source
        self._id_type = np.dtype(f"<u{width}")
        self._bounds = elias_fano.EliasFano(source.read_at(offsets_size, ids_size))
        self._doc_ids = elias_fano.EliasFano(
            source.read_at(doc_ids_size, ids_size + offsets_size)
        )

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token IDs of the document at index ``number``."""
        return self.ids(*self.bounds(number, number + 1))

    def bounds(self, start: int, end: int) -> np.ndarray:
        """Return the start token offset of each document in the range, plus the last end offset."""
        return self._bounds.select(np.arange(start, end + 1)).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ``doc_id`` of each document in the range ``[start, end)``."""
        indices = np.arange(start, end) - (len(self) - len(self._doc_ids))
        non_null = (
            self._doc_ids.select(indices[indices >= 0]).astype(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [pa.nulls(len(indices) - len(non_null), pa.int64()), pa.array(non_null)]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs at offsets ``[start, end)``."""
        width = self._id_type.itemsize
        content = self._source.read_at((end - start) * width, start * width)
        return np.frombuffer(content, self._id_type).astype(ID_TYPE)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the folder through Spark to a URI with a scheme that ``pyarrow.fs`` recognizes."""
    fs, path = filesystem.resolve(spark, folder)
    return re.sub("^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def _write_files(
    uri: str, encoder: Encoder, file_tokens: int, batches: Batches
) -> Iterator[Columns]:
    fs, folder = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    slices = iter(iter_text_slices(batches))
    for index, first_slice in enumerate(slices):
        name = f"{partition_id:06}-{index:04}-{uuid.uuid4().hex}.tokens"
        doc_ids, lengths, n_docs, n_tokens = [], [], 0, 0
        with fs.open_output_stream(f"{folder}/{name}") as output:
            for batch in chain([first_slice], slices):
                ids, offsets = encoder.encode(batch["text"])
                output.write(ids)
                doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
                lengths.append(np.diff(offsets))
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
                if n_tokens >= file_tokens or n_docs >= _FILE_DOCS:
                    break
            output.write(
                _serialize_index(
                    np.concatenate(doc_ids), np.concatenate(lengths), ids.itemsize
                )
            )
        row = {
            "task": partition_id,
            "number": index,
            "file": name,
            "n_docs": n_docs,
            "n_tokens": n_tokens,
        }
        yield {column: [value] for column, value in row.items()}


def _serialize_index(doc_ids: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    """Serialize the document offsets, ``doc_id`` deltas and footer that follow the token IDs."""
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    offsets = elias_fano.encode(sizes_to_offsets(lengths))
    deltas = elias_fano.encode((doc_ids - first_id).view(np.uint64))
    sizes = int(lengths.sum()) * width, len(offsets), len(deltas)
    return offsets + deltas + _FOOTER.pack(first_id, *sizes, width, _MAGIC)


def _read_files(uri: str, batches: Batches) -> Iterator[Columns]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as source:
            yield from _iter_document_batches(TokenFile(source), entry["start"])


def _iter_document_batches(file: TokenFile, file_start: int) -> Iterator[Columns]:
    for chunk_start in range(0, len(file), _READ_DOCS):
        chunk_offsets = file.bounds(
            chunk_start, min(chunk_start + _READ_DOCS, len(file))
        )
        for start, end in slices_by_size(np.diff(chunk_offsets), _READ_TOKENS):
            offsets = chunk_offsets[start : end + 1]
            ids = file.ids(offsets[0], offsets[-1])
            yield {
                "doc_id": file.doc_ids(chunk_start + start, chunk_start + end),
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, (offsets - offsets[0]) * ID_TYPE.itemsize),
            }
