import os
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from deckmeet.plans import named_queries
from deckmeet.session import build_session, temporary_settings
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        # With the default page size, each of the many tiny tasks would zero tens of megabytes to sort a few rows.
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Fail on joins that the optimizer reduces to an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with daylight saving; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return data_dir


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable shuffle partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during the test."""
    tables = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        tables.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return tables


class QueryResultCache:
    """Run each named query once against a table directory and cache the results."""

    def __init__(
        self, spark: SparkSession, kind: str, table_dir: str, names: Iterable[str]
    ) -> None:
        self.kind = kind
        self.table_dir = table_dir

        def run_query(name: str) -> pa.Table:
            return named_queries()[name](spark, table_dir).toArrow()

        # Queries on tables this small spend most of their time waiting, so run them concurrently.
        with ThreadPoolExecutor(max_workers=6) as pool:
            self._results = {name: pool.submit(run_query, name) for name in names}

    def __getitem__(self, name: str) -> pa.Table:
        return self._results[name].result()


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def tables(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> QueryResultCache:
    """Prepare a table directory and cache the query results that the selected tests need."""
    if request.param == "sample":
        table_dir = f"{request.getfixturevalue('sample_tables')}/sf0.01"
    else:
        table_dir = write_tables(
            tmp_path_factory.mktemp("tables"),
            make_edge_case_tables() if request.param == "odd" else {},
        )
    names = {
        mark.args[0]
        for item in request.session.items
        for mark in item.iter_markers("query")
    }
    return QueryResultCache(spark, request.param, table_dir, sorted(names))


@pytest.fixture
def result(request: pytest.FixtureRequest, tables: QueryResultCache) -> pa.Table:
    """Return the result of the query named by the test's ``query`` marker."""
    return tables[request.node.get_closest_marker("query").args[0]]
