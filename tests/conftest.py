"""Shared fixtures: the Spark session and the input data directories."""

import os

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from ridetide.sources.storage import Location
from tests.awkward_tables import write_edge_case_tables

# Every example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Jobs on small tables finish too quickly to benefit from the JVM's optimising JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST to expose any dependence on the session zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest supplied dataset."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the directory of a supplied dataset with full years for several systems."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the small edge-case dataset and return its directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["awkward_dir", "medium_dir"])
def data_dir(request):
    """Parametrize a test over the datasets on which results are verified in full."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make a stored table's next commit fail, simulating a crash after the data is written."""
    original_publish_text = Location.publish_text

    def inject_commit_failure(table_folder):
        def fail_once(location, text):
            if f"{table_folder}/commits/" in location.qualified():
                monkeypatch.setattr(Location, "publish_text", original_publish_text)
                raise OSError("stopped before the commit")
            original_publish_text(location, text)

        monkeypatch.setattr(Location, "publish_text", fail_once)

    return inject_commit_failure
