from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chatsieve.sources.store import VersionedStore
from tests.support import get_file_mtimes, collect_rows, settings


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda **options: VersionedStore(
        spark, str(tmp_path), "key string, n bigint", ["key"], **options
    )


@pytest.fixture
def changes(spark):
    """Return a factory that builds a changes DataFrame from kwargs; ``None`` marks a key as deleted."""

    def make_changes_df(**values):
        rows = [(key, n, n is None) for key, n in values.items()]
        return spark.createDataFrame(rows, "key string, n bigint, deleted boolean")

    return make_changes_df


def state(store, *args):
    return dict(collect_rows(store.read(*args)))


def test_read_returns_latest_row_per_key_and_supports_time_travel(open_store, changes):
    store = open_store()
    assert (store.latest_version(), state(store)) == (-1, {})
    store.commit(0, changes(a=1, b=1, c=1))
    store.commit(1, changes(a=2, b=None))
    store.commit(10, changes(a=None, b=3))
    assert state(open_store()) == {"b": 3, "c": 1}
    assert state(store, 9) == {"a": 2, "c": 1}
    assert state(store, -1) == {}


def test_read_returns_only_matching_keys(open_store, changes, either_join):
    store = open_store(combine=F.sum)
    store.commit(0, changes(a=1, b=1))
    store.commit(1, changes(a=2, b=2))
    keys_df = changes(a=0, z=0).select("key")
    assert state(store, None, keys_df.union(keys_df)) == {"a": 3}


def test_duplicate_and_empty_commits_are_noops(open_store, changes, tmp_path):
    open_store().commit(0, changes(a=1))
    mtimes_before = get_file_mtimes(tmp_path)
    open_store().commit(0, changes(a=2))
    open_store().upsert(changes())
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_uncommitted_write_preserves_state_and_can_be_retried(
    open_store, changes, tmp_path
):
    store = open_store()
    store.commit(0, changes(a=1))
    changes(a=7, b=7).write.parquet(f"{tmp_path}/changes-1")
    assert state(open_store()) == {"a": 1}
    open_store().upsert(changes(a=2))
    assert state(open_store()) == {"a": 2}


@pytest.mark.parametrize(("combine", "expected"), [(None, 8), (F.sum, 36)])
def test_snapshots_preserve_state_and_clean_up_old_versions(
    open_store, changes, tmp_path, combine, expected
):
    open_store(combine=combine).commit(0, changes(a=0, old=5))
    store = open_store(combine=combine, snapshot_every=2)
    for version in range(1, 9):
        store.commit(version, changes(a=version))
    assert state(store) == {"a": expected, "old": 5}
    assert state(store, 7) == {"a": 28 if combine else 7, "old": 5}
    assert {path.name for path in Path(tmp_path).iterdir()} == {
        "_committed",
        "changes-0",
        "snapshot-6",
        "changes-7",
        "changes-8",
        "snapshot-8",
    }


@pytest.mark.parametrize("combine", [None, F.max])
def test_small_commits_do_not_rewrite_a_large_state(
    spark, open_store, changes, tmp_path, combine
):
    open_store().commit(
        0, spark.range(50_000).selectExpr("concat('k', id) key", "-id n")
    )
    for versions in (range(1, 4), range(4, 8)):
        store = open_store(combine=combine, snapshot_every=3)
        for version in versions:
            deletion = {"k2": None} if version == 2 and not combine else {}
            store.commit(version, changes(k1=version, **deletion))
    keys_df = changes(k1=0, k2=0, k3=0).select("key")
    unchanged_entries = {"k2": -2, "k3": -3} if combine else {"k3": -3}
    assert state(open_store(combine=combine), None, keys_df) == {
        "k1": 7,
        **unchanged_entries,
    }
    assert state(store, 6, keys_df) == {"k1": 6, **unchanged_entries}
    assert not list(tmp_path.glob("snapshot-*"))
    assert spark.read.parquet(f"{tmp_path}/merged-7-0").count() <= 2


def test_cleanup_retains_pinned_version(open_store, changes):
    store = open_store(snapshot_every=2)
    store.keep_from = 1
    for version in range(7):
        store.commit(version, changes(a=version))
    assert state(store, 1) == {"a": 1}


@pytest.mark.parametrize("wanted", [3, 5000])
def test_key_lookup_scan_size_is_independent_of_store_size(spark, tmp_path, wanted):
    def count_scanned_rows(size):
        store = VersionedStore(spark, f"{tmp_path}/{size}", "id bigint", ["id"])
        store.commit(
            0, spark.range(size).repartition(1).sortWithinPartitions(F.hash("id"))
        )
        matched_df = store.read(matching=spark.range(size - wanted, size))
        assert len(matched_df.collect()) == wanted
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_scanned_rows(100_000) == count_scanned_rows(1_000_000) <= 20_000
