"""Test physical plan properties that affect performance at scale but not on small test data."""

from __future__ import annotations

import re

import pytest

from tests.llm.corpus import get_physical_plan
from wardlens.llm import jobs


@pytest.fixture
def all_plans(spark, small_dir, monkeypatch):
    """Return a function that runs a job and concatenates its final and checkpoint plans."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    return lambda job: get_physical_plan(job(spark, small_dir)) + "".join(plans)


@pytest.mark.parametrize(
    "job",
    [
        jobs.chat_examples,
        jobs.shard_manifest,
        jobs.mix_usage,
        jobs.quality_verdicts,
        jobs.exact_copy_groups,
    ],
)
def test_sql_only_operators_avoid_python_udfs_and_cross_joins(all_plans, job):
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", all_plans(job))


@pytest.mark.parametrize(
    "job", [jobs.token_budgets, jobs.encoding_checksums, jobs.secret_findings]
)
def test_per_document_operators_prune_columns_and_avoid_shuffles(all_plans, job):
    plan = all_plans(job)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1
