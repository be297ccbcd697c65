import pytest

from loadbay.llm.queries import SECRET_CONFIG_KEY
from loadbay.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture(params=["odd", "empty"])
def odd_rows(request):
    return EDGE_CASE_ROWS if request.param == "odd" else []


@pytest.fixture
def odd_docs(spark, odd_rows):
    """Return edge-case documents or an empty DataFrame.

    Covers nulls, blank and very long texts, duplicate rows and column name collisions.
    """
    return with_clashing_columns(make_documents_df(spark, odd_rows))


@pytest.fixture
def with_secret(spark):
    # Dummy secret for tests only.
    with temporary_settings(spark, {SECRET_CONFIG_KEY: "made up"}):
        yield
