import os
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from accrete.session import LOCAL_JVM_OPTIONS, local_session, session_setting
from tests import awkward_inputs
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        cores=8,
        memory="4g",
        settings={
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.shuffle.partitions": "4",
            "spark.log.level": "ERROR",
            # Tests run many small jobs that are too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1",
            # A large UTC offset and daylight saving time expose any dependence on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_inputs.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    empty_tables = dict.fromkeys(awkward_inputs.TABLES, ())
    return write_inputs(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:

        def apply_settings(settings):
            for name, value in settings.items():
                stack.enter_context(session_setting(spark, name, value))

        yield apply_settings


@pytest.fixture
def on_write(monkeypatch):
    """Register a callback that receives the DataFrame before each Parquet or table write."""

    def register_callback(callback):
        def wrap_write(write):
            def wrapper(writer, *args, **kwargs):
                callback(writer._df)
                write(writer, *args, **kwargs)

            return wrapper

        for name in ("parquet", "saveAsTable"):
            monkeypatch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )

    return register_callback


@pytest.fixture
def files_read(on_write):
    """Record the input files of every write, listing a file once per write that reads it."""
    input_files = []
    on_write(lambda df: input_files.extend(df.inputFiles()))
    return input_files
