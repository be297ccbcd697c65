"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

import loadbay
from loadbay import filesystem
from loadbay.workspace import new_temp_path

Batches = Iterable[pa.RecordBatch]
# Maps a batch's column names to Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, object]

SLICE_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library = WeakSet()
_worker_caches = []


def map_partitions(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    Sets the session's Arrow batch size to :data:`SLICE_BYTES` unless it is already configured.
    Spark's default is 32 times as large, and several copies of each batch are held off-heap.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    spark = rows.sparkSession
    arrow_schema = to_arrow_schema(schema)
    operation_id = uuid.uuid4()

    def process_partition(batches: Batches) -> Batches:
        _switch_operation(operation_id)
        for columns in func(_with_little_memory(batches)):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    added_schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns followed by the columns ``func`` computes for each slice."""

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            yield {name: batch[name] for name in keep} | func(batch)

    fields = [*(rows.schema[name] for name in keep), *StructType.fromDDL(added_schema)]
    return map_partitions(rows, append_columns, StructType(fields))


def iter_text_slices(batches: Batches) -> Batches:
    """Split batches into slices whose ``text`` exceeds :data:`SLICE_BYTES` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in slices_by_size(sizes, SLICE_BYTES):
            yield batch.slice(start, end - start)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return contiguous index ranges whose total size exceeds ``limit`` by at most one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input into slices of about ``rows`` rows without splitting any group.

    Yields each slice with the zero-based group index of each row. Keys must be non-null, and the
    caller must bound the group size.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        if not len(batch):
            continue
        is_group_start = np.arange(len(batch)) == 0
        for key in keys:
            is_group_start[1:] |= np.asarray(
                pc.not_equal(batch[key][1:], batch[key][:-1])
            )
        group_starts = np.flatnonzero(is_group_start)
        for start_group, end_group in slices_by_size(np.diff(group_starts), rows):
            start = group_starts[start_group]
            end = group_starts[end_group]
            yield batch.slice(start, end - start), np.cumsum(
                is_group_start[start:end]
            ) - 1
        pending_group = batch.slice(group_starts[-1])
    if pending_group is not None:
        yield pending_group, np.zeros(len(pending_group), np.int64)


def kept_between_tasks(factory: Callable) -> Callable:
    """Cache the function's latest result on each worker until it runs a different operation."""
    _worker_caches.append(lru_cache(maxsize=1)(factory))
    return _worker_caches[-1]


@lru_cache(maxsize=1)
def _switch_operation(operation_id: uuid.UUID) -> None:
    """Clear the worker's caches. Memoized, so it only runs when the operation changes."""
    for cache in _worker_caches:
        cache.cache_clear()


def _with_little_memory(batches: Batches) -> Batches:
    """Yield the batches while Arrow shares NumPy's allocator, then release unused memory.

    Workers are reused across tasks, and each allocator would otherwise retain its own peak memory.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from batches
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Distribute loadbay to the executors so it only needs to be installed on the driver."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package = Path(loadbay.__file__).parent
    # If the package is not a directory, it is in an archive that spark-submit already distributed.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        fs, path = filesystem.resolve(spark, new_temp_path(spark, "library") + ".zip")
        stream = fs.create(path, False)
        stream.write(buffer.getvalue())
        stream.close()
        context.addPyFile(fs.makeQualified(path).toUri().toString())
    _contexts_with_library.add(context)
