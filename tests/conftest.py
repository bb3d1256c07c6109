import logging
import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from chalkline.operators import skew
from chalkline.session import build_session
from tests.comparing import capture_write_plans
from tests.made_up import append_input_files
from tests.odd_league import odd_league


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session with a large, fractional-hour UTC offset, which must not affect any job."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return append_input_files(tmp_path_factory.mktemp("odd_league"), **odd_league())


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def hot_above(spark, monkeypatch):
    """Provide a setter for the hot-key threshold so that small tables trigger skew handling."""
    monkeypatch.setattr(skew, "GATHERING_HEADROOM", 1)
    yield lambda threshold: spark.conf.set(skew.HOT_KEY_ROWS_CONF, threshold)
    spark.conf.unset(skew.HOT_KEY_ROWS_CONF)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles use several tasks like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Record the executed plan of every checkpoint and write."""
    plans = []
    capture_write_plans(monkeypatch, plans.append)
    return plans


def make_metric_runner(spark: SparkSession, metric: str):
    """Build a function that runs a job and returns its result and ``metric`` summed over stages."""
    context = spark.sparkContext._jsc.sc()

    def iter_stage_metrics(after_stage_id: int = -1) -> Iterator[tuple[int, int]]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        stages = stages_newest_first.iterator()
        while stages.hasNext() and (stage := stages.next()).stageId() > after_stage_id:
            yield stage.stageId(), getattr(stage, metric)()

    def run_job(job, *args, **kwargs):
        last_stage_id, _ = next(iter_stage_metrics(), (-1, 0))
        result = job(*args, **kwargs)
        return result, sum(value for _, value in iter_stage_metrics(last_stage_id))

    return run_job


@pytest.fixture
def shuffled_bytes(spark):
    """Provide a runner that returns a job's result and its shuffle write bytes."""
    return make_metric_runner(spark, "shuffleWriteBytes")


@pytest.fixture
def spilled_bytes(spark):
    """Provide a runner that returns a job's result and spilled bytes. Sorts spill at 100 rows."""
    conf_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf = spark.sparkContext._jsc.sc().env().conf()
    conf.set(conf_key, "100")
    yield make_metric_runner(spark, "diskBytesSpilled")
    conf.remove(conf_key)


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, "chalkline")
    return caplog


@pytest.fixture
def stopped_at(monkeypatch):
    """Provide a context manager that injects a failure into ``target.name`` and expects the error.

    The failure occurs on the first call whose arguments satisfy ``when``.
    """

    @contextmanager
    def inject_failure(target, name, when=lambda *args: True):
        original = getattr(target, name)

        def fail_on_match(*args, **kwargs):
            if when(*args):
                raise RuntimeError("stopped by the test")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, name, fail_on_match)
            yield

    return inject_failure
