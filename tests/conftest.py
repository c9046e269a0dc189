import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from headword import Lexicon
from headword.plans.settings import preferring
from headword.sources import schemas
from tests import odd_tables
from tests.helpers import NO_BROADCAST_CONF


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        # Reduce per-job overhead, since the tests run thousands of tiny jobs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    """Return a data directory containing the small edge-case tables from ``odd_tables``."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.ROWS.items():
        odd_tables.write(data_dir / f"{name}.parquet", name, rows)
    return data_dir


@pytest.fixture
def no_broadcast(spark):
    """Treat every table as too large to broadcast."""
    with preferring(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run the test once with broadcast joins enabled and once with them disabled."""
    with preferring(spark, NO_BROADCAST_CONF if request.param == "shuffle" else {}):
        yield


@pytest.fixture
def lexicon(spark, odd_dir) -> Lexicon:
    return Lexicon(
        spark.read.schema(schemas.LEXICON).parquet(str(odd_dir / "lexicon.parquet"))
    )
