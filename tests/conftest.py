import itertools
import os
from datetime import timedelta

import pytest

from moodtape.queries.inputs import QueryInputs
from moodtape.queries.inputs_sql import BARS_WITH_FEATURES
from moodtape.session import build_session
from moodtape.sources.folders import Folder
from moodtape.sources.store import Store
from tests.awkward import generate_edge_case_feeds, simulate_market, write_feeds
from tests.compare import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a non-UTC time zone and non-English locale, since results must not depend on either."""
    configs = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Duser.language=de -Duser.country=DE -XX:TieredStopAtLevel=1"
        " -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("moodtape-tests", configs)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(samples_root):
    return f"{samples_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_folder(samples_root):
    return f"{samples_root}/sf0.01"


@pytest.fixture(scope="session")
def simulated_folder(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("simulated"), **simulate_market())


@pytest.fixture(params=["awkward", "sample"])
def market_folder(request):
    """Return the folder of feeds used to evaluate estimates and models."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def market_bars(market_folder):
    """Return the bars and features computed by DuckDB as a pandas DataFrame sorted by symbol and date."""
    return run_sql(
        f"SELECT * FROM {BARS_WITH_FEATURES} ORDER BY symbol, date", market_folder
    ).to_pandas()


@pytest.fixture
def market_profiles(market_bars):
    """Pivot the last 91 days of returns into one row per symbol, dropping sparse or constant series."""
    dates = [
        market_bars.date.max() - timedelta(days_ago) for days_ago in range(90, -1, -1)
    ]
    returns = market_bars.pivot(
        index="symbol", columns="date", values="returns"
    ).reindex(columns=dates)
    filled_returns = returns.dropna(thresh=60).fillna(0)
    return filled_returns[filled_returns.nunique(axis=1) > 1]


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds())


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder):
    return QueryInputs(spark, awkward_folder)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark):
    """Make small tables behave like large ones: many partitions and Arrow batches, and no automatic broadcast joins."""
    overrides = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    original_configs = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_configs.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch):
    """``stop_at(n)`` injects a failure just before the job's n-th commit, or just after it with ``after=True``."""
    original_create_text = Folder.create_text

    def inject_failure(number, after=False):
        call_counter = itertools.count(1)

        def create_text_or_fail(folder, name, text):
            should_fail = next(call_counter) == number
            if after or not should_fail:
                original_create_text(folder, name, text)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)

    return inject_failure
