from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_shop import EDGE_CASE_TABLES
from tests.support import write_data_dir
from tillbook.session import build_session
from tillbook.sources import folders


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a large UTC offset and daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tillbook-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure) -> None:
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def work_of(spark) -> Callable[[Callable[[], object]], Counter[str]]:
    """Run an action and return its input (``read``), shuffle (``shuffled``) and output (``wrote``) row counts."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_last_stage_id() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        jobs = spark_context.statusStore().jobsList(None)
        return (
            -1
            if jobs.isEmpty()
            else max(map(int, jobs.head().stageIds().mkString(" ").split()))
        )

    def measure(action: Callable[[], object]) -> Counter[str]:
        prev_stage_id = get_last_stage_id()
        metrics = Counter()
        action()
        for stage in map(
            spark_context.statusStore().lastStageAttempt,
            range(prev_stage_id + 1, get_last_stage_id() + 1),
        ):
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                wrote=stage.outputRecords(),
            )
        return metrics

    return measure


@pytest.fixture(scope="session")
def small_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def usual_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[..., None]:
    """Inject a one-time failure just before or just after the first commit whose location contains ``where``."""
    original_commit = folders.create_text

    def inject_failure(where: str = "", committed: bool = False) -> None:
        def failing_commit(spark: SparkSession, location: str, text: str) -> None:
            if committed or where not in location:
                original_commit(spark, location, text)
            if where in location:
                monkeypatch.setattr(folders, "create_text", original_commit)
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(folders, "create_text", failing_commit)

    return inject_failure
