"""Test skew handling on a corpus where copies of one row, including its id, are a third of all rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, table
from wardlens.llm.digest_index import DigestIndex
from wardlens.llm.groups import row_key, lookup_rows_by_key, split_hot_keys
from wardlens.llm.jaccard import JaccardJoin
from wardlens.llm.shingles import assign_buckets
from wardlens.llm.simhash import SimHashJoin
from wardlens.operators.tasks import TASK_ID
from wardlens.runtime import checkpoint, run_concurrently

UNIQUE_ROWS = [(n, prose(n, 30), "en", "a") for n in range(10, 270)]
REPEATED = (1, prose(1, 30), None, "a")
UNNAMED = (None, prose(2, 30), "en", None)
DUPLICATE_ID_ROW = (1, prose(3, 30), "en", "a")
ROWS = [
    *UNIQUE_ROWS,
    *[REPEATED] * 150,
    (1, REPEATED[1], "de", "b"),
    DUPLICATE_ID_ROW,
    *[UNNAMED] * 38,
]


@pytest.fixture(scope="module")
def docs(spark):
    return checkpoint(
        table(spark, ROWS, DOCUMENTS_SCHEMA).withColumn("tags", expr("map('a', 1)"))
    )


def test_only_hot_key_rows_are_split_off(docs, awkward):
    regular_df, hot_df = split_hot_keys(docs)
    assert regular_df.count() == len(UNIQUE_ROWS)
    assert Counter(row.doc_id for row in hot_df.collect()) == {1: 152, None: 38}
    assert split_hot_keys(awkward) == (awkward, None)


def test_hot_key_is_spread_across_buckets(docs):
    sizes = Counter(row[TASK_ID] for row in assign_buckets(docs, 10).collect())
    assert sizes.total() == len(ROWS) and max(sizes.values()) < 75


def test_hot_key_lookups_are_spread_across_tasks(docs, uncoalesced):
    keys_df = checkpoint(
        docs.select(row_key("text"), monotonically_increasing_id().alias("use"))
    )
    matched_df = lookup_rows_by_key(docs, keys_df, row_key("text"))
    assert matched_df.columns == [*docs.columns, "use"]
    rows = matched_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        [*UNIQUE_ROWS, DUPLICATE_ID_ROW]
    ) + Counter({REPEATED: 151, UNNAMED: 38})
    assert len({row.use for row in rows}) == len(ROWS)
    assert max(Counter(row.task for row in rows if row.doc_id == 1).values()) < 75


def test_all_deduplication_methods_keep_one_copy_of_repeated_rows(spark, docs):
    with DigestIndex(spark) as index:
        results = run_concurrently(
            spark,
            [
                lambda: index.new_documents(docs, "crowded").collect(),
                lambda: JaccardJoin(docs).representatives().collect(),
                lambda: SimHashJoin(docs).representatives().collect(),
            ],
        )
    for deduplicated in results:
        assert Counter(row[:4] for row in deduplicated) == Counter(
            [*UNIQUE_ROWS, REPEATED, DUPLICATE_ID_ROW, UNNAMED]
        )
