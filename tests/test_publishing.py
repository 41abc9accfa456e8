"""Test atomic, rename-free publishing of table versions and the diffs between versions."""

from __future__ import annotations

import os
import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests import made_up
from wardlens.plans.publishing import publish_cohort_versions
from wardlens.schema import MEASURES
from wardlens.sources import manifests
from wardlens.sources.manifests import VersionedTable
from wardlens.sources.storage import Storage
from wardlens.sources.tables import read_table

row = made_up.sheet_row


def inject_write_failure(monkeypatch, path_substring: str) -> None:
    """Make file creation fail for matching paths, after writing half of any content."""
    original_create = Storage.create

    def failing_create(storage: Storage, path: str, content: bytes = b"") -> None:
        if path_substring not in path:
            return original_create(storage, path, content)
        if content:
            original_create(storage, path, content[: len(content) // 2])
        raise InterruptedError

    monkeypatch.setattr(Storage, "create", failing_create)


def test_write_failing_at_any_step_is_not_visible_to_readers(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(lambda: spark.range(3))
    with pytest.raises(PySparkException):
        table.publish(lambda: spark.range(9).selectExpr("1 / (id - 8) AS id"))
    with pytest.raises(ZeroDivisionError):
        table.publish(lambda: spark.range(9), check=lambda df: 1 / (df.count() - 9))
    for step in ("manifest.json", "_commits"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_write_failure(patch, step)
            table.publish(lambda: spark.range(9), "second")
    assert (table.versions(), table.read().count(), len(table.abandoned())) == (
        [1],
        3,
        4,
    )
    assert table.publish(lambda: spark.range(5), "second") == 2
    assert table.publish(pytest.fail, "second") == 2


def test_published_versions_have_immutable_rows_and_schema(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "a b")
    table.publish(lambda: spark.range(3))
    table.publish(lambda: spark.range(0).selectExpr("string(id) AS name"))
    data_file = Path(table.paths(1)[-1])
    shutil.copy(data_file, data_file.with_name("part-of-a-straggler.parquet"))
    assert table.restore(1) == 3

    table_copy = VersionedTable(
        spark, shutil.copytree(tmp_path / "a b", tmp_path / "copy")
    )
    assert [table_copy.read(version).count() for version in (1, 2, 3, None)] == [
        3,
        0,
        3,
        3,
    ]
    assert (
        table_copy.read(2).dtypes == [("name", "string")] and not table_copy.abandoned()
    )


def test_later_writer_fails_on_version_conflict(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, tmp_path)
    original_create = Storage.create

    def create_after_concurrent_commit(
        storage: Storage, path: str, content: bytes = b""
    ) -> None:
        if "_commits" in path:
            monkeypatch.undo()
            table.publish(lambda: spark.range(2))
            os.utime(next(tmp_path.glob("_commits/0*")), (0, 0))
        original_create(storage, path, content)

    monkeypatch.setattr(Storage, "create", create_after_concurrent_commit)
    with pytest.raises(OSError, match="Another run"):
        table.publish(lambda: spark.range(7))
    assert (table.versions(), table.read().count()) == ([1], 2)


def test_coarse_timestamps_do_not_let_concurrent_writer_replace_version(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, tmp_path)
    original_create = Storage.create
    sleeps = []
    mtimes = {}
    # The writer that commits second gets the ID that would win a timestamp tie.
    fake_uuids = (SimpleNamespace(hex=write_id) for write_id in "az")

    def create_with_coarse_mtime(
        storage: Storage, path: str, content: bytes = b""
    ) -> None:
        if path.endswith("1-a"):
            assert table.publish(lambda: spark.range(2)) == 1
        mtimes[path] = int(sum(sleeps))
        original_create(storage, path, content)

    monkeypatch.setattr(
        manifests, "uuid", SimpleNamespace(uuid4=lambda: next(fake_uuids))
    )
    monkeypatch.setattr(manifests, "time", SimpleNamespace(sleep=sleeps.append))
    monkeypatch.setattr(Storage, "create", create_with_coarse_mtime)
    monkeypatch.setattr(Storage, "modified", lambda _, path: mtimes[path])
    with pytest.raises(OSError, match="Another run"):
        table.publish(lambda: spark.range(7))
    assert (table.versions(), table.read().count()) == ([1], 2)


def test_concurrent_runs_with_same_label_publish_one_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)

    def build_after_concurrent_commit():
        table.publish(lambda: spark.range(2), "monday")
        return spark.range(7)

    assert table.publish(build_after_concurrent_commit, "monday") == 1
    assert (table.versions(), table.read().count(), len(table.abandoned())) == (
        [1],
        2,
        1,
    )


def test_cohort_versions_match_hand_computed_changes(spark, tmp_path):
    def make_message(message_id: int, hours: int, *row_args, **overrides) -> dict:
        metadata = {
            "message_id": message_id,
            "recorded_at": made_up.START_TIME + timedelta(hours=hours),
        }
        return row(0, *row_args, **overrides, **metadata)

    def publish() -> dict:
        changes = publish_cohort_versions(spark, tmp_path, tmp_path / "out")
        return {visit: tuple(change) for visit, *change in changes.collect()}

    sheet = [row(visit, visit) for visit in range(1, 7)]
    sheet += [row(7, 2, urea_min=9.0), row(8, 2, "2-4", urea_min=5.0), row(9, 7, icu=1)]
    feed = [
        *[make_message(1, 2, 2, urea_min=made_up.NAN, htn=1)] * 2,
        make_message(2, 1, 2, icu=1),
        make_message(3, 0, 3, icu=1),
        make_message(4, 0, 4, "4-6", icu=1),
        make_message(5, 0, 5),
        make_message(6, 0, 7, icu=1),
        make_message(7, 0, 7),
        make_message(8, 0, 8),
    ]
    made_up.write_table(tmp_path, "visit_windows", sheet)
    made_up.write_table(tmp_path, "window_feed", feed)
    expected = {
        **dict.fromkeys([1, 5, 6], ("unchanged", 0, 0, 0)),
        **dict.fromkeys([7, 8], ("added", None, 0, None)),
        2: ("revised", 0, 0, 2),
        3: ("withdrawn", 0, None, None),
        4: ("revised", 0, 1, 0),
    }
    cohort_table = VersionedTable(spark, tmp_path / "out/cohort")
    assert publish() == publish() == expected and cohort_table.versions() == [1, 2]

    made_up.write_table(tmp_path, "window_feed", [make_message(9, 5, 3)], first=1)
    assert publish() == expected | {3: expected[1]}
    assert [
        cohort_table.read(version).count() for version in cohort_table.versions()
    ] == [6, 7, 8]
    assert set(MEASURES) < set(cohort_table.read().columns)
