"""Shared fixtures for the Spark session and market datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farewright.jobs.workspace import Workspace
from farewright.plans.inputs import BUNDLES
from farewright.session import build_session
from farewright.sources.tables import create_small_table
from tests.support.awkward_market import build_edge_case_tables, write_market
from tests.support.brute_force import read_bundle


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_market(build_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_MARKETS", "sf0.01,awkward").split(",")
)
def data_dir(request) -> str:
    """Return the path of each dataset in TEST_MARKETS: "awkward" (edge cases) or a subdirectory of TEST_DATA_DIR."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("sample_root") / request.param)


@pytest.fixture(scope="session")
def delivered_dir(data_dir, tmp_path_factory) -> str:
    """Write a dataset whose companies, shuttles and reviews are the accepted records from the raw files."""
    tables = {
        name: read_bundle(data_dir, bundle)[0].drop("file_name")
        for bundle, (_, name) in BUNDLES.items()
    }
    return write_market(
        build_edge_case_tables() | tables, tmp_path_factory.mktemp("delivered")
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(overrides: dict) -> None:
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Force large-table query plans on small inputs by disabling broadcast joins and splitting skewed keys."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda schema, rows=(): create_small_table(spark, rows, schema)


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def result_on(request, spark, outcomes):
    """Provide a function that returns the result of this test's `analysis` on a dataset, or raises its error.

    Small inputs leave most cores idle, so a test's first case runs all selected cases concurrently and caches them.
    """

    def get_result(dataset_dir: str):
        test = request.function
        if (test, dataset_dir) not in outcomes:
            analyses = {
                item.callspec.params["analysis"]
                for item in request.session.items
                if item.function is test
            }
            with ThreadPoolExecutor(4) as pool:
                outcomes[test, dataset_dir] = {
                    analysis: pool.submit(
                        lambda fn: fn(spark, dataset_dir).toArrow(), analysis
                    )
                    for analysis in analyses
                }
        return outcomes[test, dataset_dir][request.getfixturevalue("analysis")].result()

    return get_result
