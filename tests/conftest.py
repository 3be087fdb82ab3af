import os

import pytest
from pyspark.sql import DataFrameWriter

from attrlens.session import build_session
from attrlens.sources.workspace import Workspace
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Small test tables must still span multiple partitions, and results must not depend on the time zone.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Return a list that captures the formatted query plan of every DataFrame written from this point on."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_and_capture_plan(writer, df) -> None:
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_and_capture_plan)
    return plans
