"""Reading, validating and repairing delivered lines. All lines are made up for the tests."""

import random
from collections import Counter
from os.path import getsize
from pathlib import Path
from urllib.parse import urlparse

import pytest

from loadbay.operators.inference import apply_inferred_types, guess_types
from loadbay.operators.records import split_lines, get_valid_records, validate_lines
from loadbay.queries.csv_files import csv_infer_types_sampled
from loadbay.queries.datasets import HIRE_RECORD, write_landing_files, read_table
from loadbay.sources.csv_input import (
    read_named,
    read_raw,
    read_sample,
    read_typed,
    get_max_field_count,
)
from loadbay.sources.text_files import read_lines, write_lines
from tests.odd_tables import BOM, NOON
from tests.support import (
    bag,
    collect_column,
    list_data_files,
    make_df,
    parse_schema,
    parse_utc,
    values,
)


def random_records(count):
    """Yield pairs of a random well-formed CSV line and the fields it encodes."""
    rng = random.Random(7)
    for _ in range(count):
        fields = [
            "".join(
                rng.choices(f'ab1 \t,;"\\#\x00\x85{BOM}￿\N{GRINNING FACE}', k=length)
            )
            for length in rng.choices(range(5), k=rng.randint(1, 5))
        ]
        encoded_fields = [
            (
                '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'
                if "," in field or '"' in field or rng.random() < 0.2
                else field
            )
            for field in fields
        ]
        yield ",".join(encoded_fields), fields


def test_split_lines_recovers_original_fields(spark):
    records = list(random_records(20_000))
    lines_df = make_df(spark, "line string", [line for line, _ in records])
    assert values(split_lines(lines_df, 3)) == [
        (line, *(field or None for field in [*fields, "", ""][:3]), len(fields) == 3)
        for line, fields in records
    ]


def test_read_raw_matches_spark_csv_reader(spark, tmp_path):
    path = tmp_path / "jobs.csv"
    path.write_bytes(
        b'1,Clerk\r\n\r\n2,"Smith, \\"Senior\\""\r\n3\r\n4, a ,b\r\n007,null'
    )
    raw_df = read_raw(spark, path, 2)
    assert raw_df.columns == ["_c0", "_c1"]
    assert values(raw_df) == values(spark.read.csv(str(path)))
    assert values(read_typed(spark, path, parse_schema("id int, job string")))[-1] == (
        7,
        "null",
    )


def test_read_raw_matches_spark_csv_reader_on_malformed_quotes(spark, tmp_path):
    path = tmp_path / "names.csv"
    names = [
        "plain,x",
        '"Cut, off',
        '"a,b"c,x',
        '"a""b",x',
        'O"Neil,x',
        ' "a,b"',
        r'"a\nb",x',
    ]
    path.write_text("\n".join(f"1,{name}" for name in names))
    assert values(read_raw(spark, path, 3)) == values(spark.read.csv(str(path)))


def test_short_first_line_does_not_drop_columns(spark, tmp_path):
    path = tmp_path / "hires.csv"
    path.write_text('1,cut\n2,"a,b",c,d,e')
    df = read_raw(spark, path, get_max_field_count(spark, path))
    assert values(df) == [("1", "cut", None, None, None), ("2", "a,b", "c", "d", "e")]


def test_reads_files_recursively(spark, tmp_path):
    for i, folder in enumerate([tmp_path, tmp_path / "day=1", tmp_path / "a" / "b"]):
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "hires.csv").write_text(str(i))
    assert sorted(collect_column(read_raw(spark, tmp_path, 1))) == ["0", "1", "2"]


def test_missing_file_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        read_raw(spark, tmp_path / "nowhere.csv", 1)


def test_lines_round_trip_through_text_files(spark, tmp_path):
    lines_df = make_df(spark, "line string", [BOM, f"{BOM}a", "", " \t", "\x00\x85"])
    write_lines(lines_df, tmp_path / "lines")
    assert bag(read_lines(spark, tmp_path / "lines")) == bag(lines_df)


@pytest.mark.parametrize(
    ("line", "reason", "reason_after_repair"),
    [
        (f"1,A,{NOON},1,1", None, None),
        ("1,,,,", None, None),
        ("1,A", "field_count", "field_count"),
        ("1,A,,,,,", "field_count", None),
        ("1,A,,,,x", "field_count", "field_count"),
        ("1;A;;;", "field_count", None),
        (",A,x,x,x", "missing_id", "missing_id"),
        ("7.0,A,x,x,x", "bad_id", "bad_datetime"),
        ("1,A,2023-04-05 06:07:08,1,1", "bad_datetime", "bad_datetime"),
        ("1,A,, 1,1.5", "bad_department_id", "bad_job_id"),
    ],
)
def test_rejection_reason_is_first_validation_error(
    spark, line, reason, reason_after_repair
):
    lines_df = make_df(spark, "line string", [line])
    for repair, expected in ((False, reason), (True, reason_after_repair)):
        validated_df = validate_lines(lines_df, HIRE_RECORD, repair=repair)
        assert values(validated_df.select("line", "reason")) == [(line, expected)]


def test_validate_lines_rejects_conflicting_field_names(spark):
    with pytest.raises(ValueError, match="taken: Line, reason"):
        validate_lines(
            make_df(spark, "line string", ["1,a"]),
            parse_schema("Line int, reason string"),
        )


def test_repair_preserves_string_fields(spark):
    lines_df = make_df(spark, "line string", [f"1.0; Doe, J\\ 2.0; {NOON} ; ;-3.00"])
    repaired_df = get_valid_records(validate_lines(lines_df, HIRE_RECORD, repair=True))
    assert values(repaired_df) == [
        (1, " Doe, J\\ 2.0", parse_utc("2023-04-05 12:00"), None, -3)
    ]


def test_repair_preserves_valid_records(spark, generated_dir):
    lines_df = read_table(spark, generated_dir, "hire_lines").select("line_id", "line")
    valid_records = bag(get_valid_records(validate_lines(lines_df, HIRE_RECORD)))
    assert valid_records < bag(
        get_valid_records(validate_lines(lines_df, HIRE_RECORD, repair=True))
    )


def test_long_quoted_field_is_not_truncated(spark):
    lines_df = make_df(spark, "line string", ['1,"' + 'a,\\"' * 100_000 + '",,,'])
    for repair in (False, True):
        validated_df = validate_lines(lines_df, HIRE_RECORD, repair=repair)
        assert values(validated_df.select("name", "reason")) == [
            ('a,"' * 100_000, None)
        ]


@pytest.mark.parametrize("length", [1, 50_000])
def test_malformed_quotes_parse_consistently_across_field_lengths(spark, length):
    filler = "x" * length
    expected_by_line = {
        f'1,"{filler},a,b,c,d" ,2': ("1", f"{filler},a,b,c,d", "2", True),
        f'1,"{filler},a,b,c,d': ("1", f"{filler},a,b,c,d", None, False),
        f'1,"{filler},a"b,2': ("1", f'"{filler},a"b', "2", True),
    }
    split_df = split_lines(make_df(spark, "line string", list(expected_by_line)), 3)
    assert values(split_df.drop("line")) == list(expected_by_line.values())


def test_file_without_line_breaks_is_rejected_as_single_line(spark):
    lines_df = make_df(spark, "line string", ['1,"a, b",,2,3' * 10_000])
    validated_df = validate_lines(lines_df, HIRE_RECORD)
    assert values(validated_df.select("name", "job_id", "reason")) == [
        ("a, b", 31, "field_count")
    ]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["007", "-2147483648", None], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9" * 30], "decimal(38,0)"),
        (["1", "2.5", "1e3"], "double"),
        ([NOON, "2023-04-05T06:07:08.009Z"], "timestamp"),
        (["7", "9" * 40], "string"),
        (["1.0E20", "NaN", "-Infinity"], "double"),
        (["2023-04-05", None], "date"),
        (["2023-04-05", "2023-04-05 06:07:08"], "timestamp"),
        (["2023-04-05", "2023-02-30"], "string"),
        (["2023-04-05", "2023"], "string"),
        (["true", "FALSE"], "boolean"),
        (["1", " 2"], "string"),
        (["1", "true"], "string"),
        ([NOON, "2023-02-30T00:00:00Z"], "string"),
        ([None], "string"),
    ],
)
def test_inference_selects_first_type_matching_all_values(spark, texts, expected):
    typed_df = apply_inferred_types(make_df(spark, "`a.b` string", texts))
    assert typed_df.dtypes == [("a.b", expected)]
    assert [value is None for value in collect_column(typed_df)] == [
        text is None for text in texts
    ]


def test_inferred_timestamps_default_to_utc(spark):
    cases = {
        "2024-03-10 02:30:00": parse_utc("2024-03-10 02:30"),
        "2023-04-05T08:07:08.009123+02:00": parse_utc("2023-04-05 06:07:08.009123"),
        "2023-04-05T06:07": parse_utc("2023-04-05 06:07"),
        "2023-04-05": parse_utc("2023-04-05"),
    }
    assert collect_column(
        apply_inferred_types(make_df(spark, "at string", cases))
    ) == list(cases.values())


def test_inference_considers_all_rows(spark):
    df = spark.range(0, 50_000, 1, 4).selectExpr(
        "if(id = 0, 'x', string(id)) AS early_text",
        "if(id = 49999, 'x', string(id)) AS late_text",
        "if(id = 49999, '0.5', string(id)) AS late_fraction",
    )
    inferred_types = dict(apply_inferred_types(df).dtypes)
    assert inferred_types == {
        "early_text": "string",
        "late_text": "string",
        "late_fraction": "double",
    }


def test_guess_types_tolerates_a_few_invalid_values(spark):
    sample_df = make_df(spark, "id string", ["1"] * 18 + ["3000000000", "n/a", None])
    assert values(guess_types(sample_df)) == [("id", "bigint", 0.95, "string", 20)]


def test_sampled_inference_matches_full_scan(spark, generated_dir):
    path = write_landing_files(spark, generated_dir, "hire_lines")
    full_results = sorted(
        guess_types(read_named(spark, path, HIRE_RECORD.names)).collect()
    )
    sampled_results = sorted(csv_infer_types_sampled(spark, generated_dir).collect())
    assert len(sampled_results) == len(HIRE_RECORD)
    for sampled, full in zip(sampled_results, full_results):
        assert sampled.guessed_type == full.guessed_type
        assert sampled.fit_share == pytest.approx(full.fit_share, abs=0.02)
        assert sampled.sampled_values == pytest.approx(
            full.sampled_values / 10, rel=0.15
        )


def test_sampled_inference_covers_all_columns_regardless_of_sample_size(
    spark, data_dir
):
    results = (
        csv_infer_types_sampled(spark, data_dir).dropna(subset="guessed_type").collect()
    )
    assert sorted(row.column_name for row in results) == sorted(HIRE_RECORD.names)
    assert all((row.fit_share is None) == (row.sampled_values == 0) for row in results)


def test_sampled_inference_avoids_full_table_scan(spark, generated_dir, tmp_path):
    table_path = tmp_path / "hire_lines.parquet"
    lines_df = read_table(spark, generated_dir, "hire_lines").select("line")
    lines_df.write.option("maxRecordsPerFile", 40).parquet(str(table_path))
    result_df = csv_infer_types_sampled(spark, tmp_path)
    scanned_files = [Path(urlparse(file).path) for file in result_df.inputFiles()]
    assert scanned_files and all(file.parent == table_path for file in scanned_files)
    assert (
        sum(map(getsize, scanned_files))
        < sum(map(getsize, list_data_files(table_path))) / 4
    )


@pytest.mark.parametrize("small_files", [63, 639])
def test_large_file_is_sampled_proportionally_regardless_of_file_count(
    spark, tmp_path, small_files
):
    (tmp_path / "large.csv").write_text("text\n" * 94_000)
    for i in range(small_files):
        (tmp_path / f"{i}.csv").write_text("1234\n" * (6390 // small_files))
    sample_df = read_sample(spark, tmp_path, ["value"], fraction=0.1)
    assert Counter(collect_column(sample_df)) == pytest.approx(
        {"text": 9400, "1234": 639}, rel=0.15
    )
    assert guess_types(sample_df).first().guessed_type == "string"


def test_sampling_many_files_reads_only_a_subset(spark, tmp_path):
    for i in range(256):
        (tmp_path / f"file [{i}].csv").write_text(f"{i}\n" * 40)
    sample_df = read_sample(spark, tmp_path, ["file_no"], fraction=0.125)
    rows_per_file = Counter(collect_column(sample_df))
    assert len(sample_df.inputFiles()) == len(rows_per_file) == 64
    assert rows_per_file.total() == pytest.approx(256 * 40 * 0.125, rel=0.1)
