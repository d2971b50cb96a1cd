from __future__ import annotations

import os
from pathlib import Path

import pytest

from matchdesk import Scorebook, build_session, read_history
from matchdesk.sources.tables import read_requests
from tests.made_up import messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Use a zone with DST to expose unintended conversions of local times through the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(with_settings):
    """Disable partition coalescing and broadcast joins so that small inputs execute like large ones."""
    with_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def shuffled(spark, many_partitions, monkeypatch) -> list[dict[str, str]]:
    """Return a list that captures the schema (column name to type) of each shuffle in a checkpointed plan."""
    dataframe_class = type(spark.range(0))
    shuffle_schemas = []
    original_checkpoint = dataframe_class.checkpoint

    def collect_shuffle_schemas(node) -> None:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            shuffle_schemas.append(
                {
                    field.name(): field.dataType().simpleString()
                    for field in node.schema().fields()
                }
            )
        for index in range(node.children().size()):
            collect_shuffle_schemas(node.children().apply(index))

    def checkpoint_spy(df):
        collect_shuffle_schemas(df._jdf.queryExecution().executedPlan())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    return shuffle_schemas


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return messy_tables(seed=7)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def messy_book(spark, messy_dir) -> Scorebook:
    return Scorebook.from_history(read_history(spark, messy_dir))


@pytest.fixture(scope="session")
def messy_requests(spark, messy_dir):
    return read_requests(spark, messy_dir)
