import os
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from staylake.session import start_session
from tests import made_up
from tests.compare import SqlOracle


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can exercise recovery from task failures.
    session = start_session("local[*,2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and broadcasts so that small tables behave like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.staylake.broadcastLimitBytes": "-1",
        }
    )


@pytest.fixture(scope="session")
def stored_plans(spark):
    """Return a context manager that captures physical plans of Parquet writes and checkpoints."""
    df_class = type(spark.range(0))

    @contextmanager
    def capture_plans():
        plans = []

        def with_capture(method, get_df):
            def wrapper(target, *args, **kwargs):
                plans.append(
                    get_df(target)._jdf.queryExecution().executedPlan().toString()
                )
                return method(target, *args, **kwargs)

            return wrapper

        with pytest.MonkeyPatch.context() as patch:
            write = with_capture(DataFrameWriter.parquet, lambda writer: writer._df)
            patch.setattr(DataFrameWriter, "parquet", write)
            patch.setattr(
                df_class, "checkpoint", with_capture(df_class.checkpoint, lambda df: df)
            )
            yield plans

    return capture_plans


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_edge_case_inputs(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def expected(data_dir):
    return SqlOracle(data_dir)
