import os
from functools import cache
from types import SimpleNamespace

import pytest

from bankmart.runtime import session_setting
from tests.awkward import write_awkward_extracts, write_empty_extracts
from tests.support import get_data_dir, create_local_session

SYNTHETIC_EXTRACT_WRITERS = {
    "awkward": write_awkward_extracts,
    "empty": write_empty_extracts,
}
TEST_DATA_OVERRIDE = os.environ.get("BANKMART_TEST_DATA")


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def locate(spark, tmp_path_factory):
    """Return a function mapping a dataset name to its directory, generated or in ``TEST_DATA_DIR``."""

    @cache
    def get_dataset_path(name: str) -> str:
        if name not in SYNTHETIC_EXTRACT_WRITERS:
            return get_data_dir(name)
        path = str(tmp_path_factory.mktemp(name))
        SYNTHETIC_EXTRACT_WRITERS[name](spark, path)
        return path

    return get_dataset_path


@pytest.fixture(params=(TEST_DATA_OVERRIDE or "awkward").split(","))
def extracts(request, locate) -> str:
    return locate(request.param)


@pytest.fixture(params=(TEST_DATA_OVERRIDE or "awkward,sf0.01").split(","))
def sample(request, locate) -> SimpleNamespace:
    """Provide extracts for statistical tests. Only realistic datasets contain learnable patterns."""
    is_realistic = request.param not in (*SYNTHETIC_EXTRACT_WRITERS, "sf0.001")
    return SimpleNamespace(folder=locate(request.param), is_realistic=is_realistic)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code path used when both sides are large."""
    monkeypatch.setattr("bankmart.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
