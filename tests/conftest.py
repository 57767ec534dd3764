import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from plotlex import settings
from plotlex.sources.tables import SCHEMAS, Tables
from tests import odd_tables

# Forces the large-scale code paths on tiny tables: hot keys are salted, and broadcast joins and
# partition coalescing are disabled. The time zone is far from UTC to expose time zone dependencies.
LARGE_SCALE_CONF = {
    settings.HOT_KEY_ROWS.key: "9",
    settings.BROADCAST_ROWS.key: "0",
    settings.REPARTITION_BYTES_PER_CORE.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("plotlex-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_scale(spark) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> Tables:
    return Tables(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_all_tables(
        tmp_path_factory.mktemp("odd tables"), odd_tables.ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_all_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples and a DDL schema or table name."""

    def create_df(rows, schema: str, session: SparkSession = spark) -> DataFrame:
        return session.createDataFrame(
            odd_tables.to_arrow_table(rows, SCHEMAS.get(schema, schema))
        )

    return create_df
