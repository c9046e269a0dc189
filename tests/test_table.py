from pathlib import Path

import pyarrow.dataset
import pytest

from headword import Table
from headword.folder import HadoopDirectory
from headword.sources import table as table_module
from tests.helpers import to_multiset, list_files, make_df, stopped_at_commit


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "key string, value long").coalesce(1)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_does_not_delete_files(table, rows):
    Path(table.path).mkdir()
    (Path(table.path) / "notes.txt").write_text("kept")
    [first_snapshot] = table.replace(rows(("a", 1))).current_folders()
    files_before = list_files(table.path)

    assert table.replace(rows(("b", 2))).read().collect() == [("b", 2)]
    assert files_before < list_files(table.path)
    assert table.superseded_folders() == [first_snapshot]


def test_external_readers_never_see_multiple_versions(table, rows):
    [current_snapshot] = (
        table.replace(rows(("a", 1))).replace(rows(("a", 1))).current_folders()
    )
    assert pyarrow.dataset.dataset(table.path).files == []
    assert pyarrow.dataset.dataset(current_snapshot).count_rows() == 1
    assert (
        max(Path(table.path).glob("_commits/0*")).read_text()
        == Path(current_snapshot).name
    )


def test_filesystem_calls_per_batch_and_directory_count_are_bounded(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_CHANGES", 4)
    monkeypatch.setattr(
        HadoopDirectory, "names", lambda *_: pytest.fail("a folder was listed")
    )
    real_exists, calls = HadoopDirectory.exists, []
    monkeypatch.setattr(
        HadoopDirectory,
        "exists",
        lambda directory: calls.append(batch_id) or real_exists(directory),
    )
    for batch_id in range(14):
        table.append(rows(("a", batch_id)), portion=batch_id)
        assert len(table.current_folders()) < 4
    assert [*map(calls.count, (2, 3, 4))] == [*map(calls.count, (11, 12, 13))]
    table.append(rows(("a", 3)), portion=3)
    assert to_multiset(Table(table.spark, table.path).read()) == to_multiset(
        ("a", batch_id) for batch_id in range(14)
    )


def test_open_table_sees_later_commits_from_other_writers(spark, table, rows):
    table.replace(rows(("a", 1))).read()
    Table(spark, table.path).replace(rows(("b", 2))).append(rows(("c", 3)))
    assert dict(table.read().collect()) == {"b": 2, "c": 3}


def test_uncommitted_write_is_not_visible(table, rows):
    table.replace(rows(("a", 1)))
    with stopped_at_commit(table.path):
        table.replace(rows(("b", 2)))
    assert table.read().collect() == [("a", 1)]


def test_empty_partitioned_table_preserves_columns(table, rows):
    result_df = table.replace(rows(), partition_by=["key"]).read()
    assert result_df.count() == 0 and sorted(result_df.columns) == ["key", "value"]


def test_append_is_idempotent_per_batch(table, rows):
    for batch_id in (0, 1, 1, 0):
        table.append(rows(("a", 1)), portion=batch_id)
    assert table.read().count() == 2


def test_upsert_keeps_last_write_per_key(table, rows, either_join):
    table.replace(rows(("a", 5), ("b", 5), (None, 5)))
    table.upsert(rows(("a", 9), ("c", 0)), ["key"])
    table.upsert(rows(("a", 1), (None, None), ("c", 1)), ["key"])
    assert dict(table.read().collect()) == {"a": 1, "b": 5, "c": 1, None: None}


def test_upsert_ignores_late_arriving_older_version(table, rows, either_join):
    table.upsert(rows(("a", 5), ("b", 5)), ["key"], newest_by=["value"])
    table.upsert(rows(("a", 1), ("b", 9)), ["key"], newest_by=["value"])
    assert dict(table.read().collect()) == {"a": 5, "b": 9}


def test_increments_are_compacted_without_double_counting(
    spark, table, rows, monkeypatch, either_join
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_CHANGES", 2)
    for batch_id in (0, 1, 2, 2):
        table.increment(rows(("a", 1), (None, batch_id)), ["key"], portion=batch_id)
    [snapshot] = table.current_folders()
    assert to_multiset(spark.read.parquet(snapshot)) == to_multiset(
        [("a", 3), (None, 3)]
    )

    table.increment(rows(("a", 1)), ["key"], portion=3)
    assert dict(table.read().collect()) == {"a": 4, None: 3}
