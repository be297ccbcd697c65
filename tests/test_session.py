"""Tests for session settings, concurrent actions and shared storage for intermediate results."""

import time
from pathlib import Path

import pytest

from loadbay import workspace
from loadbay.session import (
    build_session,
    tune_shuffle_partitions,
    run_concurrently,
    temporary_settings,
)
from tests.support import Stop, collect_column, stop

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_user_settings_override_defaults(spark):
    session = build_session("loadbay-tests")
    assert session.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert (
        session.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    )


def test_temporary_settings_are_restored_after_failure(spark):
    original_settings = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", INITIAL_PARTITION_NUM_KEY: "5"}
    with pytest.raises(Stop), temporary_settings(spark, overrides):
        stop()
    assert spark.conf.getAll == original_settings


def test_shuffle_partitions_scale_with_input_unless_configured(spark):
    with temporary_settings(spark, {INITIAL_PARTITION_NUM_KEY: "50"}):
        tune_shuffle_partitions(spark, input_bytes=2**40)
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "50"
        spark.conf.unset(INITIAL_PARTITION_NUM_KEY)
        tune_shuffle_partitions(spark, input_bytes=2**40)
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "8192"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(Stop):
        run_concurrently(spark, [stop, lambda: finished.append(time.sleep(0.2))])
    assert finished


def test_scratch_folder_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = workspace.materialize(spark.range(1))
    paths_before = set(checkpoint_dir.iterdir())
    with workspace.scratch_folder(spark, "work") as scratch_dir:
        assert Path(scratch_dir).parent == checkpoint_dir
        workspace.materialize(spark.range(1), scratch_dir)
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert collect_column(existing_df) == [0]


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_temp_path(spark, "work")
