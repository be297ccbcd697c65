import os
import uuid
from pathlib import Path

import pytest

from loadbay.session import build_session, temporary_settings
from loadbay.sources.table_folder import TableFolder
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "loadbay-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to expose code that assumes a UTC session.
            "spark.sql.session.timeZone": "America/New_York",
            # Fail on codegen compilation errors instead of silently running ten times slower.
            "spark.sql.codegen.fallback": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    """Yield the session with AQE partition coalescing off, so small shuffles use multiple tasks."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark


@pytest.fixture(autouse=True)
def no_configured_database(monkeypatch):
    """Unset database environment variables so tests never connect to a developer's database."""
    for name in [name for name in os.environ if name.startswith("LOADBAY_DB_")]:
        monkeypatch.delenv(name)


@pytest.fixture(scope="session")
def generated_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.ROWS, [])
    )


@pytest.fixture(params=["generated", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory that opens a fresh ``TableFolder`` by name, as a newly started job would."""
    return lambda name, schema=None: TableFolder(spark, tmp_path / name, schema)
