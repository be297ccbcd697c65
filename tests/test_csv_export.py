"""Tests for CSV export and reconciliation. The edge-case strings are synthetic."""

import random
import re
from pathlib import Path

import pytest

from loadbay.operators.nested import flat_schema, flatten, nest_columns
from loadbay.operators.reconcile import reconcile
from loadbay.operators.schema_gate import SchemaMismatchError
from loadbay.queries.csv_files import csv_export_no_overwrite
from loadbay.sources.csv_export import ExportError, export_csv, read_export
from tests.odd_tables import BOM
from tests.support import bag, collect_column, list_data_files, make_df, values

RENAMED_EXPORT_PATTERN = r"report-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\.csv"
PADDING = "".join(map(chr, range(0x21)))


def random_texts(count, seed):
    rng = random.Random(seed)
    alphabet = f'aN \t\r\n,"\\\\#\x00{BOM}￿\N{GRINNING FACE}'
    lengths = rng.choices([None, 0, 1, 2, 3, 6], k=count)
    return [
        None if size is None else "".join(rng.choices(alphabet, k=size))
        for size in lengths
    ]


@pytest.mark.parametrize(
    "names", [("n", "a", "b"), ("a", "n", "b"), ("a",), ("n",)], ids="".join
)
def test_lossless_export_round_trips_all_values(spark, tmp_path, names):
    records = zip(
        [1, None] * 2500, random_texts(5000, seed=1), random_texts(5000, seed=2)
    )
    df = make_df(spark, "n int, a string, b string", list(records)).select(*names)
    path = export_csv(df, tmp_path, "rows", lossless=True)
    assert bag(read_export(spark, path, df.schema, lossless=True)) == bag(df)


@pytest.mark.parametrize("names", [("n", "a"), ("a", "n"), ("a",), ("n",)], ids="".join)
def test_default_export_only_trims_strings(spark, tmp_path, names):
    numbers = [1, None] * 2500
    texts = random_texts(5000, seed=3)
    df = make_df(spark, "n int, a string", list(zip(numbers, texts))).select(*names)
    trimmed = [(text or "").strip(PADDING) or None for text in texts]
    expected_df = make_df(spark, "n int, a string", list(zip(numbers, trimmed))).select(
        *names
    )
    assert bag(read_export(spark, export_csv(df, tmp_path, "rows"), df.schema)) == bag(
        expected_df
    )


def test_name_collision_does_not_overwrite_existing_export(spark, tmp_path):
    output_dir = tmp_path / "not" / "there"
    first_path = export_csv(spark.range(0, 8, 1, 4), output_dir, "report")
    original_contents = {
        file: file.read_bytes() for file in list_data_files(first_path)
    }
    second_path = export_csv(
        spark.range(0, 8, 1, 4), output_dir, "report", single_file=True
    )
    assert Path(first_path) == output_dir / "report.csv"
    assert re.fullmatch(RENAMED_EXPORT_PATTERN, Path(second_path).name)
    assert (len(original_contents), len(list_data_files(second_path))) == (4, 1)
    assert {
        file: file.read_bytes() for file in list_data_files(first_path)
    } == original_contents


def test_exports_with_same_name_get_distinct_folders(spark, odd_dir):
    exports_df = csv_export_no_overwrite(spark, odd_dir).orderBy("export_no")
    first, second, third = collect_column(exports_df.select("folder_name"))
    assert first == "report.csv" and second != third
    assert re.fullmatch(RENAMED_EXPORT_PATTERN, second) and re.fullmatch(
        RENAMED_EXPORT_PATTERN, third
    )


@pytest.mark.parametrize("unwritable", ["raise_error('stop')::string", "array(id)"])
def test_write_error_includes_export_name(spark, tmp_path, unwritable):
    with pytest.raises(ExportError, match="'payroll'"):
        export_csv(spark.range(1).selectExpr(unwritable), tmp_path, "payroll")


def test_nest_columns_reverses_flatten(spark):
    ddl = "a struct<b: int, c: struct<`d.e`: string>>, b int"
    df = make_df(spark, ddl, [((1, ("x",)), 2)])
    flat_df = flatten(df)
    assert flat_df.columns == flat_schema(df.schema).names == ["b", "d.e", "b"]
    assert values(nest_columns(flat_df, df.schema)) == values(df)


@pytest.mark.parametrize(
    ("copied", "mismatches"),
    [
        ([(None, 1), (2, 2), (2, 2), (1, None)], []),
        ([(1, None), (None, 1), (2, 2), (2, 3)], ["b", "*"]),
        ([(1, None), (None, 1)], ["a", "b", "*"]),
        ([(1, 1), (None, None), (2, 2), (2, 2)], ["*"]),
    ],
    ids=["reordered", "changed", "repeats lost", "values swapped between rows"],
)
def test_reconcile_reports_mismatched_columns(spark, copied, mismatches):
    source_df = make_df(spark, "a int, b int", [(1, None), (None, 1), (2, 2), (2, 2)])
    report_df = reconcile(
        source_df, make_df(spark, "a int, b int", copied).select("b", "a")
    )
    assert (
        collect_column(report_df.filter("NOT matches").select("column_name"))
        == mismatches
    )


def test_reconcile_rejects_schema_mismatch(spark):
    with pytest.raises(SchemaMismatchError):
        reconcile(make_df(spark, "a int", [1]), make_df(spark, "a bigint", [1]))
