"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay.filesystem import join, list_names, make_folder, move
from loadbay.operators.frames import with_partition_row_index
from loadbay.sources.text_files import with_byte_order_mark
from loadbay.streaming.landing import read_line_stream, read_parquet_stream
from loadbay.streaming.micro_batches import StreamJob
from loadbay.workspace import new_temp_path, scratch_folder

FileFormat = Literal["text", "parquet"]


class Replay(NamedTuple):
    """A source stream for a job, and a function that runs the job over all staged batches."""

    stream: DataFrame
    feed: Callable[[StreamJob], None]


@contextmanager
def replay(
    df: DataFrame,
    file_format: FileFormat = "parquet",
    runs: int = 2,
    batches_per_run: int = 2,
) -> Iterator[Replay]:
    """Replay a DataFrame as a stream of micro-batches through a landing directory.

    Rows are distributed round-robin, unchanged, into one set of files per batch. Each run moves
    its batches into the landing directory, resumes the job from its checkpoint and stops once the
    available data is processed. The text format expects a single column named ``line``.
    """
    spark = df.sparkSession
    with scratch_folder(spark, "replay") as temp_dir:
        staging_dir = join(temp_dir, "waiting")
        landing_dir = join(temp_dir, "landing")
        _write_batches(df, runs * batches_per_run, staging_dir, file_format)
        make_folder(spark, landing_dir)
        batch_names = list_names(spark, staging_dir)

        def run_job(job: StreamJob) -> None:
            checkpoint_path = new_temp_path(spark, "stream")
            for start in range(0, len(batch_names), batches_per_run):
                for name in batch_names[start : start + batches_per_run]:
                    move(spark, join(staging_dir, name), join(landing_dir, name))
                job.catch_up(checkpoint_path)

        file_counts = (
            len(list_names(spark, join(staging_dir, name))) for name in batch_names
        )
        files_per_batch = max(file_counts, default=1)
        if file_format == "text":
            yield Replay(read_line_stream(spark, landing_dir, files_per_batch), run_job)
        else:
            yield Replay(
                read_parquet_stream(spark, landing_dir, files_per_batch, df.schema),
                run_job,
            )


def _write_batches(
    df: DataFrame, num_batches: int, output_dir: str, file_format: FileFormat
) -> None:
    row_index = col("_position")
    batched_df = with_partition_row_index(df, "_position").withColumn(
        "delivery_no", row_index % num_batches
    )
    if file_format == "text":
        line = with_byte_order_mark(col("line"), opens_file=row_index < num_batches)
        batched_df = batched_df.withColumn("line", line).sortWithinPartitions(
            "delivery_no", row_index
        )
    batched_df.drop("_position").write.save(
        output_dir, file_format, partitionBy="delivery_no"
    )
