"""Shared SparkSession and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.support import run_sql
from wardlens.plans.sheet_sql import WITHIN_VISIT_FILL_CTE, SHEET_CTE
from wardlens.runtime import build_session
from wardlens.schema import TABLE_SCHEMAS


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Small Arrow batches split groups across batches; a large UTC offset exposes date shifts.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles keep many partitions, as they would at scale."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset with enough visits to evaluate a model."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    made_up.write_table(
        data_dir, "visit_windows", made_up.make_edge_case_sheet(), files=3
    )
    made_up.write_table(data_dir, "window_feed", made_up.make_edge_case_feed(), files=2)
    made_up.write_table(
        data_dir, "export_lines", made_up.make_edge_case_export_lines(), files=2
    )
    made_up.write_table(
        data_dir, "run_predictions", made_up.make_edge_case_predictions(), files=3
    )
    made_up.write_table(data_dir, "model_runs", made_up.make_edge_case_runs())
    made_up.write_table(
        data_dir, "feature_lists", made_up.make_edge_case_column_lists()
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_cohort(odd_dir) -> pd.DataFrame:
    """Compute the reference cohort for the edge-case sheet without Spark."""
    return run_sql(
        f"WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE} SELECT * FROM cohort", odd_dir
    ).to_pandas()


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        made_up.write_table(data_dir, table_name, [])
    return str(data_dir)
