import os
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pytest

from tests import feeds
from tests.comparing import connect
from tillworks.crosscheck import build_reference_sql
from tillworks.plans.build import build_tables
from tillworks.plans.lineage import Shop
from tillworks.session import build_session
from tillworks.sources.feeds import MAIN_FEEDS


@dataclass(frozen=True)
class Dataset:
    """A directory of raw feeds and a DuckDB connection for querying them."""

    path: str
    database: duckdb.DuckDBPyConnection

    @classmethod
    def at(cls, path) -> "Dataset":
        return cls(str(path), connect(str(path)))

    def expected(self, name: str) -> duckdb.DuckDBPyRelation:
        return self.database.sql(build_reference_sql(name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow one retry per task, since a cluster would also retry failed tasks.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options: dict[str, str]) -> None:
        for option, value in options.items():
            original_conf.setdefault(option, spark.conf.get(option, None))
            spark.conf.set(option, value)

    yield set_options
    for option, value in original_conf.items():
        if value is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, value)


@pytest.fixture(scope="session")
def shop_data() -> Dataset:
    return Dataset.at(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> Dataset:
    return Dataset.at(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Dataset:
    return Dataset.at(
        feeds.write(
            tmp_path_factory.mktemp("awkward"), **feeds.generate_edge_case_feeds()
        )
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> Dataset:
    return Dataset.at(feeds.write(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session", params=["shop_data", "awkward_data", "no_data"])
def any_data(request) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def built(spark, tmp_path_factory):
    """Factory that loads and builds one shared warehouse per dataset and returns its root. Treat it as read-only."""
    warehouse_roots = {}

    def get_or_build_warehouse(dataset: Dataset) -> str:
        if dataset.path not in warehouse_roots:
            root = str(tmp_path_factory.mktemp("warehouse"))
            shop = Shop.writing(spark, dataset.path, root)
            for feed in MAIN_FEEDS:
                shop.warehouse.replace(feed, shop[feed])
            build_tables(shop)
            warehouse_roots[dataset.path] = root
        return warehouse_roots[dataset.path]

    return get_or_build_warehouse
