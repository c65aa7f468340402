import pytest
from hypothesis import settings
from pyspark import Accumulator
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from scrimmage.operators import features
from scrimmage.operators.joins import BROADCAST_ROWS_SETTING
from scrimmage.operators.ordering import GROUP_ROWS_SETTING
from scrimmage.operators.partitions import TASK_ROWS_SETTING
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import get_data_dir, get_local_session

# Each Hypothesis example runs Spark jobs, so limit the example count and disable the deadline.
settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return get_local_session()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces small inputs through the large-data code paths and uses a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "5")
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a low rows-per-task threshold and the default group size threshold."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def feature_rows(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Accumulator:
    """Return an accumulator that counts computed feature rows, including recomputations."""
    row_count = spark.sparkContext.accumulator(0)
    original_transform = features.with_prior_season
    count_udf = udf(lambda _: row_count.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        features,
        "with_prior_season",
        lambda *args: original_transform(*args).filter(count_udf("week")),
    )
    return row_count
