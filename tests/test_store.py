"""Tests that TableStore commits are atomic across tables and never delete existing data."""

from pathlib import Path

import pytest

from countinghouse.sources.scratch import materialize
from countinghouse.sources.store import TableStore
from tests.comparison import collect_sorted_rows


def test_load_is_not_visible_until_committed(spark, store):
    with store.load() as load:
        load.replace("a", spark.range(2))
        load.append("a", spark.range(5, 6))
        load.progress["job"] = 1
        assert load["a"].count() == 3
        assert "a" not in store.snapshot()
    snapshot = TableStore(spark, store.location).snapshot()
    assert (collect_sorted_rows(snapshot["a"]), snapshot.progress) == (
        [(0,), (1,), (5,)],
        {"job": 1},
    )


def test_failed_load_leaves_all_tables_unchanged(spark, store):
    with store.load() as load:
        load.replace("a", spark.range(1))
    with pytest.raises(Exception, match="broken on purpose"), store.load() as load:
        load.replace("a", spark.range(9))
        load.replace(
            "b",
            spark.range(1).selectExpr(
                "CAST(raise_error('broken on purpose') AS INT) AS x"
            ),
        )
    assert list(store.snapshot()) == ["a"]
    assert store.snapshot()["a"].count() == 1


def test_snapshot_is_isolated_from_table_replacement(spark, store):
    with store.load() as load:
        load.replace("a", spark.range(1))
    old_snapshot = store.snapshot()
    with store.load() as load:
        load.replace("a", load["a"].union(spark.range(2)))
    assert (old_snapshot["a"].count(), store.snapshot()["a"].count()) == (1, 3)
    assert store.superseded_folders(keep_from=2) == old_snapshot.folders("a")
    assert store.superseded_folders(keep_from=1) == []


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.load() as stale_load:
        stale_load.replace("a", spark.range(1))
        with store.load() as concurrent_load:
            concurrent_load.replace("a", spark.range(2))
    assert store.snapshot()["a"].count() == 2


def test_version_increments_only_when_load_has_changes(store):
    for version in range(10):
        assert store.snapshot().version == version
        with store.load() as load:
            load.progress["job"] = version
        with store.load():
            pass


def test_fill_if_empty(spark, store):
    with store.load() as load:
        for row_count in (0, 2, 5):
            load.fill_if_empty("calendar", spark.range(row_count))
    assert store.snapshot()["calendar"].count() == 2


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(tmp_path) for file in files
    )


def test_projected_table_shares_files_with_full_table(spark, store):
    with store.load() as load:
        load.replace("short", spark.range(1).selectExpr("id", "'a' AS origin"))
        load.narrow("short", ["id"], whole="long")
        load.append("short", spark.range(1, 2))
    tables = store.snapshot()
    assert sorted(tables["short"].collect()) == [(0,), (1,)]
    assert tables["long"].collect() == [(0, "a")]
    assert tables.folders("long") == tables.folders("short")[:1]
    assert store.superseded_folders(keep_from=tables.version) == []
