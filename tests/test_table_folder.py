"""Tests for Parquet-backed tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from loadbay import filesystem
from loadbay.operators.schema_gate import SchemaMismatchError
from loadbay.sources.table_folder import ConcurrentWriteError
from tests.support import Stop, collect_column, parse_schema, stop


def test_unwritten_table_is_empty_with_schema_and_raises_without(new_table):
    assert collect_column(new_table("t", parse_schema("id bigint")).read()) == []
    with pytest.raises(FileNotFoundError, match="no table"):
        new_table("t").read()


def test_overwrite_can_read_from_same_table(spark, new_table):
    new_table("t").overwrite(spark.range(2))
    original_df = new_table("t").read()
    new_table("t").overwrite(original_df.selectExpr("id + 10 AS other"))
    assert sorted(collect_column(new_table("t").read().select("other"))) == [10, 11]
    assert sorted(collect_column(original_df)) == [0, 1]


@pytest.mark.parametrize("write", ["overwrite", "append"])
def test_failed_or_interrupted_write_is_not_visible(
    spark, new_table, monkeypatch, write
):
    table = new_table("t")
    table.overwrite(spark.range(1))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('stop'), id) AS id"
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df)
    monkeypatch.setattr(table, "publish", stop)
    with pytest.raises(Stop):
        getattr(table, write)(spark.range(4))
    assert collect_column(new_table("t").read()) == [0]


def test_append_rejects_schema_mismatch(spark, new_table):
    new_table("t").append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        new_table("t").append(spark.range(1).toDF("ID"))


def test_compaction_preserves_rows_labels_and_superseded_folders(spark, new_table):
    table = new_table("t")
    table.append(spark.range(1), "first.label")
    table.append(spark.range(1, 2))
    appended_folders = table.live_folders()
    new_table("t").compact()
    assert sorted(collect_column(table.read())) == [0, 1]
    assert len(table.live_folders()) == 1 and table.has_label("first.label")
    assert table.superseded_folders() == appended_folders
    assert all(Path(folder).exists() for folder in appended_folders)


def test_compaction_aborts_on_concurrent_append_without_data_loss(
    spark, new_table, monkeypatch
):
    table = new_table("t")
    table.append(spark.range(1))
    original_stage = table.stage

    def stage_with_concurrent_append(df, version):
        new_table("t").append(spark.range(1, 2))
        return original_stage(df, version)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    assert sorted(collect_column(table.read())) == [0, 1]


def test_detects_schema_change_by_another_writer(spark, new_table):
    table = new_table("t")
    table.overwrite(spark.range(1))
    new_table("t").overwrite(spark.range(1).selectExpr("'a' AS name"))
    assert table.schema.names == table.read().columns == ["name"]


def test_concurrent_writers_cannot_claim_same_version(spark, new_table, monkeypatch):
    new_table("t").append(spark.range(1))
    original_claim = filesystem.claim

    def claim_after_concurrent_append(*args):
        monkeypatch.setattr(filesystem, "claim", original_claim)
        new_table("t").append(spark.range(1, 2))
        return original_claim(*args)

    monkeypatch.setattr(filesystem, "claim", claim_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        new_table("t").overwrite(spark.range(5, 6))
    assert sorted(collect_column(new_table("t").read())) == [0, 1]


def test_abandoned_claim_does_not_block_later_writes(spark, new_table, monkeypatch):
    original_claim = filesystem.claim
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            filesystem, "claim", lambda *args: original_claim(*args) and stop()
        )
        new_table("t").append(spark.range(1))
    new_table("t").overwrite(spark.range(5, 6))
    assert collect_column(new_table("t").read()) == [5]
