from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from lakeferry import tuning
from lakeferry.session import build_session, configured
from tests.odd_tables import write_edge_case_tables
from tests.support import explain_plan


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tests",
        {
            # Allow one retry per task so that tests can inject task failures.
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def large_scale(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so that a few hundred rows use the plans for large, skewed tables."""
    settings = {
        tuning.SMALL_INPUT_BYTES.key: 0,
        tuning.HOT_GROUP_MIN_ROWS.key: 20,
        tuning.REQUESTS_PER_BUCKET.key: 4,
        tuning.LOOKUPS_PER_BUCKET.key: 4,
        tuning.BROADCAST_ROWS.key: 0,
        tuning.REWRITE_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=[0, 10_000], ids=["shuffled requests", "broadcast requests"])
def either_join(spark: SparkSession, large_scale: None, request) -> Iterator[None]:
    """Run under `large_scale` twice: once with requests shuffled and once with them broadcast."""
    with configured(spark, {tuning.BROADCAST_ROWS.key: request.param}):
        yield


@pytest.fixture
def summer_time(spark: SparkSession) -> Iterator[None]:
    """Use a session time zone with DST, where some local times are nonexistent or ambiguous."""
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


@pytest.fixture
def written_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[list[str]]:
    """Capture the query plan of each `DataFrameWriter.parquet` call made during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        yield plans
