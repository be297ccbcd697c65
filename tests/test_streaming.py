"""Tests for streaming failures, restarts and late-arriving data. All data is synthetic."""

import dataclasses
import os
from datetime import datetime, timezone
from itertools import count
from queue import SimpleQueue

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadbay.plans.run_log import RunLog
from loadbay.queries.datasets import DECLARED_SCHEMAS
from loadbay.queries.streams import stream_metrics, stream_staff_prepare
from loadbay.sources.table_folder import TableFolder
from loadbay.streaming import loads, running_results
from loadbay.streaming.landing import read_line_stream, read_parquet_stream
from loadbay.streaming.running_table import RunningAggregateTable
from loadbay.streaming.seen_ids import SeenIds
from tests.odd_tables import JULY, SEPTEMBER
from tests.support import (
    Stop,
    make_arrow_table,
    bag,
    collect_column,
    make_df,
    get_physical_plan,
    parse_schema,
    stop,
    values,
)

RECORD_COUNT_METRICS = ("records_read", "records_written", "records_quarantined")


class LandingZone:
    """A landing directory and the checkpoint location of the streaming job that reads it."""

    def __init__(self, root):
        self.folder = root / "landing"
        self.checkpoint = root / "checkpoint"
        self.folder.mkdir()
        self._numbers = count(1)

    def deliver_text(self, text):
        temp_file = self.folder / ".incomplete"
        temp_file.write_text(text)
        return temp_file.rename(self.folder / f"{next(self._numbers)}.csv")

    def deliver_rows(self, ddl, rows):
        pq.write_table(
            make_arrow_table(rows, ddl), self.folder / f"{next(self._numbers)}.parquet"
        )

    def run(self, job):
        job.catch_up(self.checkpoint)

    def crash_after_storing(self, job):
        """Write the next micro-batch, then fail before Spark commits it to the checkpoint."""

        def store_and_fail(batch_df, label):
            job.store(batch_df, label)
            raise Stop

        with pytest.raises(StreamingQueryException, match="Stop"):
            self.run(dataclasses.replace(job, store=store_and_fail))


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path)


@pytest.fixture
def load_ids(spark, landing, new_table):
    """Return a factory for jobs that load one ID per line. Each call simulates a new process."""

    def build_job(target=None, quarantine=None, **options):
        lines_df = read_line_stream(spark, landing.folder, 1)
        schema = parse_schema("id int not null")
        tables = target or new_table("target"), quarantine or new_table("quarantine")
        return loads.load_lines(lines_df, schema, *tables, **options)

    return build_job


@pytest.mark.parametrize("unwritten", [None, "target", "quarantine"])
def test_replayed_batch_completes_only_missing_write(
    landing, load_ids, new_table, monkeypatch, unwritten
):
    landing.deliver_text("1\n1\n x\n")
    failing_tables = {unwritten: new_table(unwritten)} if unwritten else {}
    for table in failing_tables.values():
        monkeypatch.setattr(table, "publish", stop)
    landing.crash_after_storing(load_ids(**failing_tables))
    landing.deliver_text("2\n\n\n3,3")
    reports = []
    landing.run(load_ids(report=reports.append))
    assert sorted(collect_column(new_table("target").read())) == [1, 1, 2]
    assert sorted(values(new_table("quarantine").read())) == [
        ("1.csv", " x", "bad_id"),
        ("2.csv", "3,3", "field_count"),
    ]
    assert (reports[-1].records_read, reports[-1].records_written) == (2, 1)


def test_append_fails_on_target_schema_mismatch(spark, landing, load_ids, new_table):
    new_table("target").overwrite(make_df(spark, "id string", ["old"]))
    landing.deliver_text("1")
    with pytest.raises(StreamingQueryException, match="refusing to write"):
        landing.run(load_ids())
    assert collect_column(new_table("target").read()) == ["old"]


def test_late_file_with_old_modification_time_is_loaded(landing, load_ids, new_table):
    landing.deliver_text("1")
    landing.run(load_ids())
    os.utime(landing.deliver_text("2"), (JULY.timestamp(),) * 2)
    landing.run(load_ids())
    assert sorted(collect_column(new_table("target").read())) == [1, 2]


def test_job_with_trigger_interval_keeps_loading_new_files(
    landing, load_ids, new_table
):
    reports = SimpleQueue()
    query = load_ids(report=reports.put).start(
        landing.checkpoint, interval="100 milliseconds"
    )
    try:
        for batch_number in (1, 2):
            landing.deliver_text(str(batch_number))
            reports.get(timeout=120)
            assert new_table("target").read().count() == batch_number
    finally:
        query.stop()


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(
    landing, load_ids, new_table
):
    first_file = landing.deliver_text("1")
    landing.run(load_ids())
    first_file.unlink()
    landing.deliver_text("2")
    load_ids().catch_up(landing.checkpoint.with_name("another"))
    assert sorted(collect_column(new_table("target").read())) == [1, 2]


def test_word_counts_are_current_after_each_batch(spark, landing, tmp_path):
    def build_job():
        return running_results.build_word_count_job(
            read_line_stream(spark, landing.folder, 1), tmp_path / "t"
        )

    job, word_counts = build_job()
    landing.deliver_text("a a b")
    landing.crash_after_storing(job)
    assert dict(values(word_counts.read())) == {"a": 2, "b": 1}
    landing.deliver_text("b c")
    landing.run(build_job()[0])
    assert dict(values(word_counts.read())) == {"a": 2, "b": 2, "c": 1}


def test_late_arriving_record_does_not_overwrite_newer_record(
    spark, landing, new_table, tmp_path
):
    ddl = "landed_at timestamp, line string"
    record_schema = parse_schema("id int not null, name string")
    lines_df = read_parquet_stream(spark, landing.folder, 1, parse_schema(ddl))
    job, latest_records = running_results.build_latest_record_job(
        lines_df,
        record_schema,
        "id",
        ["landed_at"],
        tmp_path / "t",
        new_table("quarantine"),
    )
    landing.deliver_rows(ddl, [(SEPTEMBER, "1,"), (JULY, "2,old"), (JULY, "bad")])
    landing.crash_after_storing(job)
    landing.deliver_rows(ddl, [(JULY, "1,old"), (SEPTEMBER, "2,new")])
    landing.run(job)
    assert sorted(values(latest_records.read())) == [
        (1, None, SEPTEMBER),
        (2, "new", SEPTEMBER),
    ]
    assert collect_column(new_table("quarantine").read().select("line")) == ["bad"]


def test_events_are_deduplicated_across_batches_and_restarts(spark, landing, tmp_path):
    ddl = DECLARED_SCHEMAS["run_events"]
    events_df = read_parquet_stream(spark, landing.folder, 1, parse_schema(ddl))
    job, counters = running_results.build_run_counter_job(events_df, tmp_path / "t")
    event, late_event = (
        (event_id, 1, None, "task_end", JULY, "failed", (10, 7)) for event_id in (1, 2)
    )
    landing.deliver_rows(
        ddl, [event, event, (3, 1, None, "app_end", SEPTEMBER, None, None)]
    )
    landing.crash_after_storing(job)
    assert values(counters.read()) == [(1, 1, 10, 7, True, SEPTEMBER)]
    landing.deliver_rows(ddl, [event, late_event])
    landing.run(job)
    assert values(counters.read()) == [(1, 2, 20, 14, True, SEPTEMBER)]


def test_large_aggregate_table_is_not_rewritten_for_every_batch(spark, new_table):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = new_table("t", parse_schema("id bigint, n bigint"))
    totals = RunningAggregateTable(
        table, ["id"], sum_by_id, small_bytes=0, max_pending=2
    )
    all_keys_df = spark.range(50_000).selectExpr("nullif(id, 0) AS id", "1L AS n")
    totals.merge(all_keys_df, "base")
    [base_folder] = table.live_folders()
    for batch_number in range(1, 5):
        batch_df = make_df(spark, "id bigint, n bigint", [(None, 1), (None, 1)])
        assert [totals.merge(batch_df, str(batch_number)) for _ in range(2)] == [1, 1]
        assert values(totals.read().filter("id IS NULL")) == [
            (None, 1 + 2 * batch_number)
        ]
        assert table.live_folders()[0] == base_folder and len(table.live_folders()) <= 3

    for label in ("as large as the table", "next"):
        totals.merge(all_keys_df, label)
    assert base_folder not in table.live_folders()
    assert bag(totals.read().select("n")) == {(3,): 49_999, (11,): 1}


def test_batch_is_logged_exactly_once_regardless_of_failure_point(
    spark, landing, load_ids, tmp_path
):
    log = RunLog(spark, tmp_path / "log")
    landing.deliver_text("1\n1\nx")
    landing.crash_after_storing(load_ids().logged(log))
    with pytest.raises(StreamingQueryException, match="Stop"):
        landing.run(load_ids(report=stop).logged(log))
    landing.deliver_text("2")
    landing.run(load_ids().logged(log))
    counts_df = (
        log.read()
        .filter("started_at <= ended_at")
        .select("table_name", *RECORD_COUNT_METRICS)
    )
    assert sorted(values(counts_df)) == [("target", 1, 1, 0), ("target", 3, 2, 1)]


def test_streams_write_each_target_row_at_least_once(spark, odd_dir):
    metrics_df = stream_metrics(spark, odd_dir)
    rewrite_counts = dict(
        values(metrics_df.selectExpr("stream_name", "records_written - target_rows"))
    )
    assert (
        rewrite_counts["staff"] == 0
        and rewrite_counts["hires"] > 0
        and rewrite_counts["runs"] > 0
    )


def test_deduplication_stores_only_ids_and_scans_only_batch_id_range(spark, tmp_path):
    seen_ids = SeenIds(spark, tmp_path / "ids", "id")
    with seen_ids.first_arrivals(
        spark.range(0, 2**40, 2**30).withColumn("v", lit(1)), "wide"
    ):
        pass
    batch_df = make_df(spark, "id long, v int", [(0, 1), (5, 2), (5, 2)])
    with pytest.raises(Stop), seen_ids.first_arrivals(batch_df, "next"):
        stop()
    with seen_ids.first_arrivals(batch_df, "next") as (new_records_df, records_read):
        assert (values(new_records_df), records_read) == ([(5, 2)], 3)
        assert "LessThanOrEqual(id,5)" in get_physical_plan(new_records_df)
    assert TableFolder(spark, tmp_path / "ids").read().columns == ["id"]


def test_each_batch_of_staff_changes_has_one_job_timestamp(spark, odd_dir):
    test_started_at = datetime.now(timezone.utc)
    timestamps = set(
        collect_column(stream_staff_prepare(spark, odd_dir).select("job_ts"))
    )
    assert len(timestamps) == 4
    assert test_started_at <= min(timestamps) and max(timestamps) <= datetime.now(
        timezone.utc
    )
