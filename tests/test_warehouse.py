from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from shortlens import scratch
from shortlens.frames import create_summary_df
from shortlens.sources.warehouse import ConcurrentLoad, MissingTable, Warehouse
from tests.helpers import assert_rows_equal, get_physical_plan, rows, settings


def test_writes_are_not_visible_before_commit(spark, warehouse):
    load = warehouse.begin()
    load.write_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(MissingTable):
        warehouse.table("a")
    committed = load.commit()
    assert Warehouse(spark, warehouse.root).snapshot() == committed
    assert warehouse.table("b").count() == 2


def test_old_snapshot_remains_readable_after_overwrite(spark, warehouse):
    old = warehouse.publish({"a": spark.range(1), "b": spark.range(2)})
    new = warehouse.publish({"a": spark.range(5)})
    assert [
        snapshot.table(name).count() for snapshot in (old, new) for name in "ab"
    ] == [1, 2, 5, 2]
    assert old.folders - new.folders == set(old.tables["a"].folders)


def test_commit_fails_after_concurrent_load_commits(spark, warehouse):
    stale_load = warehouse.begin()
    stale_load.write("a", spark.range(1))
    warehouse.publish({"a": spark.range(2)})
    with pytest.raises(ConcurrentLoad):
        stale_load.commit()
    assert warehouse.table("a").count() == 2


def test_resumed_load_reuses_only_completed_tables(spark, warehouse):
    interrupted_load = warehouse.begin("nightly")
    interrupted_load.write("a", spark.range(1))
    partial_write_dir = Path(interrupted_load.new_folder("b").removeprefix("file:"))
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_text(
        "made-up remains of a write that was cut off"
    )

    resumed_load = warehouse.begin("nightly")
    resumed_load.write_all({"a": spark.range(1), "b": spark.range(2)})
    snapshot = resumed_load.commit()
    assert snapshot.tables["a"] == interrupted_load.draft.tables["a"]
    assert [snapshot.table(name).count() for name in "ab"] == [1, 2]


def test_upsert_rewrites_only_affected_buckets(spark, warehouse):
    def upsert(changes):
        load = warehouse.begin()
        load.upsert(
            "a",
            create_summary_df(spark, changes.items(), "key int, value int"),
            ["key"],
            keep=col("value") >= 0,
        )
        return load.commit().folders

    expected = dict.fromkeys(range(100), 0)
    before = upsert(expected)
    after = upsert({7: 1, 8: -1})
    assert len(before) == len(after) == 8 and len(before - after) <= 2
    assert_rows_equal(
        warehouse.table("a"), [(key, int(key == 7)) for key in expected if key != 8]
    )
    assert "Join" not in get_physical_plan(warehouse.table("a"))
    assert (
        upsert(dict.fromkeys(expected, -1)) == set() and warehouse.table("a").isEmpty()
    )


def test_appended_folders_are_compacted_at_threshold(spark, warehouse, monkeypatch):
    monkeypatch.setattr("shortlens.sources.warehouse._FOLDERS_PER_MERGE", 3)
    folder_counts = []
    for batch in range(10):
        load = warehouse.begin()
        load.append("a", spark.range(batch, batch + 1, numPartitions=1))
        folder_counts.append(len(load.commit().folders))
        assert warehouse.snapshot().version == batch + 1
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_rows_equal(warehouse.table("a"), zip(range(10)))


def test_scratch_scope_uses_configured_folder_and_deletes_only_its_own_tables(
    spark, tmp_path
):
    (tmp_path / "theirs").write_text("kept")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            unscoped_df = scratch.materialize(spark.range(1), "lasting")
            with scratch.scratch_scope(spark):
                scratch.materialize(spark.range(1), "passing")
                assert list(tmp_path.rglob("passing-*"))
    assert not list(tmp_path.rglob("passing-*"))
    assert rows(unscoped_df) == [(0,)]
    assert (tmp_path / "theirs").read_text() == "kept"


def test_cluster_requires_shared_checkpoint_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(cluster_session)
