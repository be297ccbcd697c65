"""Tests for schema comparison, both pairwise and across a load history."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadbay.functions.type_names import is_lossless_conversion
from loadbay.operators.schema_gate import (
    SchemaMismatchError,
    compare_schemas,
    require_same_schema,
)
from loadbay.operators.schema_history import check_schema_sync
from loadbay.queries import history, history_sql
from loadbay.queries.datasets import DECLARED_SCHEMAS
from tests import odd_tables
from tests.support import assert_equals_sql, bag, make_df, parse_schema, values


@pytest.mark.parametrize(
    ("source", "names_ok", "fields_ok", "differing"),
    [
        ("b string, a int", True, True, []),
        ("a bigint, b string", True, False, ["a"]),
        ("A int, b string", False, False, ["A", "a"]),
        ("a int, a int, b string", False, False, ["a"]),
        ("a int, b string, `` int", False, False, [""]),
        ("a int, c string", False, False, ["b", "c"]),
    ],
)
def test_names_and_types_are_compared_as_multisets(
    spark, source, names_ok, fields_ok, differing
):
    diff = compare_schemas(parse_schema(source), parse_schema("a int, b string"))
    assert (diff.names_ok, diff.fields_ok) == (names_ok, fields_ok)
    assert diff.differing_columns == differing


def test_nullability_and_metadata_checks_are_opt_in():
    base_schema = StructType().add("a", "integer")
    annotated_schema = StructType().add(
        "a", "integer", nullable=False, metadata={"scale": 0}
    )
    assert compare_schemas(base_schema, annotated_schema).fields_ok
    assert not compare_schemas(
        base_schema, annotated_schema, check_nullability=True
    ).fields_ok
    assert not compare_schemas(
        base_schema, annotated_schema, check_metadata=True
    ).fields_ok


def test_schema_mismatch_error_lists_source_and_target_fields(spark):
    with pytest.raises(
        SchemaMismatchError, match="only in source: a date; only in target: a int"
    ):
        require_same_schema(parse_schema("a date"), parse_schema("a int"))


def generate_schema_pairs(count):
    """Yield source and target fields from a small pool, so duplicates and matches are common."""
    rng = random.Random(3)

    def generate_field():
        name = rng.choice(["a", "A", ""])
        data_type = rng.choice(["int", "int", "bigint"])
        return name, data_type, rng.random() < 0.8, rng.choice(["{}"] * 5 + ["{ }"])

    for _ in range(count):
        source = [generate_field() for _ in range(rng.randint(0, 5))]
        target = [field if rng.random() < 0.7 else generate_field() for field in source]
        target += [generate_field() for _ in range(rng.choice([0, 0, 1, 2]))]
        rng.shuffle(target)
        yield source, target[rng.choice([0, 0, 1]) :]


def build_field_rows(schema_pairs):
    return [
        (load_id, f"table {load_id % 3}", side, field_no, *field)
        for load_id, pair in enumerate(schema_pairs)
        for side, fields in zip(("source", "target"), pair)
        for field_no, field in enumerate(fields, start=1)
    ]


def compute_expected_schema_comparison(source, target):
    def fields_match(num_attrs):
        return Counter(field[:num_attrs] for field in source) == Counter(
            field[:num_attrs] for field in target
        )

    wider_schema, other_schema = (
        (source, target) if len(source) > len(target) else (target, source)
    )
    unmatched_names = [name for name, *_ in wider_schema]
    for name, *_ in other_schema:
        if name in unmatched_names:
            unmatched_names.remove(name)
    return fields_match(1), fields_match(2), fields_match(4), ", ".join(unmatched_names)


def test_schema_sync_results_match_per_load_comparison(spark):
    schema_pairs = list(generate_schema_pairs(2000))
    fields_df = make_df(
        spark, DECLARED_SCHEMAS["schema_fields"], build_field_rows(schema_pairs)
    )
    assert bag(check_schema_sync(fields_df).drop("table_name")) == Counter(
        (load_id, *compute_expected_schema_comparison(*pair))
        for load_id, pair in enumerate(schema_pairs)
        if any(pair)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (history.schema_drift_history, history_sql.SOURCE_DRIFT),
        (history.schema_conform_forecast, history_sql.CONFORM_EFFECTS),
    ],
    ids=["drift", "forecast"],
)
def test_long_histories_match_sql_across_partitions(many_tasks, tmp_path, query, sql):
    data_dir = odd_tables.write(
        tmp_path, {"schema_fields": build_field_rows(generate_schema_pairs(2000))}
    )
    assert_equals_sql(query(many_tasks, data_dir), sql, data_dir)


def test_identifies_lossless_type_conversions(spark):
    cases = [
        ("int", "bigint", True),
        ("bigint", "int", False),
        ("int", "decimal(12,2)", True),
        ("int", "decimal(11,2)", False),
        ("decimal(9,0)", "int", True),
        ("decimal(10,0)", "int", False),
        ("decimal(4,2)", "decimal(10,1)", False),
        ("int", "double", True),
        ("bigint", "double", False),
        ("date", "timestamp", True),
        ("timestamp", "date", False),
        ("boolean", "string", True),
        ("array<int>", "string", False),
        ("string", "int", False),
        ("unheard of", "unheard of", True),
    ]
    cases_df = make_df(spark, "source string, target string, holds boolean", cases)
    is_lossless = is_lossless_conversion(col("target"), col("source"))
    assert values(cases_df.select("source", "target", is_lossless)) == cases
