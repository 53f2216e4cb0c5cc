"""Fixtures shared by all tests."""

import pytest

from millrace.operators import ordering, reshape
from millrace.operators.materialize import create_local_df
from millrace.session import changed_setting
from tests.odd_rows import write_tables
from tests.support import data_folder, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Directory of tables at the smallest scale factor, with edge-case rows added."""
    return write_tables(
        data_folder("sf0.001"), tmp_path_factory.mktemp("odd"), with_rows=True
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables with the same schemas as ``data_dir``."""
    return write_tables(
        data_folder("sf0.001"), tmp_path_factory.mktemp("empty"), with_rows=False
    )


@pytest.fixture(scope="session")
def training_dir():
    """Directory of tables large enough to train a model on."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from rows and a schema."""
    return lambda rows, schema: create_local_df(spark, rows, schema)


@pytest.fixture
def tiny_pieces(monkeypatch):
    """Lower the size thresholds so that a few dozen rows split into many ranges and chunks."""
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 2)
    monkeypatch.setattr(ordering, "MAX_RANGE_ROWS", 20)
    monkeypatch.setattr(reshape, "COPIES_PER_CHUNK", 3)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with changed_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
