"""Test helpers for running reference SQL and comparing tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.learning.samples import Samples
from wardlens.runtime import checkpoint, create_lookup_table
from wardlens.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        for name in actual_row:
            key = {column: actual_row[column] for column, _ in sort_keys[:3]}
            assert _values_match(
                actual_row[name], expected_row[name]
            ), f"{name} at {key}: {actual_row[name]} != {expected_row[name]}"


def make_samples(spark, x, labels, held_out=None, partitions: int = 3) -> Samples:
    """Build ``Samples`` with row indices as IDs and features named ``x0``, ``x1``, ..."""
    held_out = np.zeros((len(x), 1), bool) if held_out is None else held_out
    rows = zip(range(len(x)), labels.tolist(), x.tolist(), held_out.tolist())
    schema = "id bigint, label int, x array<double>, held_out array<boolean>"
    df = checkpoint(create_lookup_table(spark, rows, schema).repartition(partitions))
    return Samples(df, tuple(f"x{index}" for index in range(x.shape[1])))


def collect_scores(scores_df: DataFrame) -> pd.DataFrame:
    """Collect a learner's scores to pandas, sorted by fit and ID."""
    return scores_df.toPandas().sort_values(["fit", "id"], ignore_index=True)


def pairwise_auc(labels, scores) -> float:
    """Compute the AUC by brute force, comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return float(((positives > negatives) + 0.5 * (positives == negatives)).mean())


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics for each stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in {n for job in jobs for n in job.stageIds}
    ]


def _values_match(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return False
