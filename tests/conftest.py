import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from rollbook.operators.skew import HOT_KEY_ROWS_CONF, TILE_ROWS_CONF
from rollbook.session import build_session
from rollbook.sources.journal import Journal
from rollbook.sources.parquet_store import ParquetStore

# Each example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m"

# Disable automatic broadcast joins and lower the hot-key threshold to a few rows.
_LARGE_DATA_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    HOT_KEY_ROWS_CONF: "8",
    TILE_ROWS_CONF: "4",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(configured):
    """Force the code paths for large, skewed data, even on tiny tables."""
    with configured(_LARGE_DATA_SPARK_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def both_routes(request):
    """Run a test twice: with the default config and with the config for large, skewed data."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def report(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "report"))


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path / "journal"))
