"""Shared test helpers."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def parse_schema(ddl):
    return StructType.fromDDL(ddl)


def make_arrow_table(rows, ddl):
    schema = to_arrow_schema(parse_schema(ddl))
    columns = [[row[position] for row in rows] for position in range(len(schema))]
    return pa.Table.from_arrays(columns, schema=schema)


def make_df(spark, ddl, rows):
    """Create a DataFrame from rows. Single-column rows may be given as scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def values(rows):
    """Collect a DataFrame as a list of tuples in row order, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))


def collect_column(rows):
    return [value for (value,) in values(rows)]


def bag(rows):
    return Counter(values(rows))


def get_physical_plan(rows):
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(data_dir):
    return sorted(Path(data_dir).rglob("part-*"))


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def assert_equals_sql(rows, sql, data_dir):
    """Assert that a DataFrame and a DuckDB query have the same column names, types and row multiset."""
    with connect_duckdb(data_dir) as conn:
        conn.register("actual", rows.toArrow())
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = conn.sql("FROM actual"), conn.sql("FROM expected")
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        extra_rows = (
            conn.sql("FROM actual EXCEPT ALL FROM expected").limit(5).fetchall()
        )
        missing_rows = (
            conn.sql("FROM expected EXCEPT ALL FROM actual").limit(5).fetchall()
        )
        assert (
            not extra_rows and not missing_rows
        ), f"surplus: {extra_rows}\nmissing: {missing_rows}"


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise Stop


def failing_once(rows):
    """Return the same rows, but fail each task's first attempt after it has emitted all batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return rows.mapInArrow(fail_first_attempt, rows.schema)
