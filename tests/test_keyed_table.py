from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from quotemill.errors import LakeError, WriteConflictError
from quotemill.folders import materialize, scratch_scope, get_shared_dir
from quotemill.session import run_concurrently, create_small_frame
from quotemill.sources import keyed_table
from quotemill.sources.keyed_table import KeyedTable


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a separate process."""
    return lambda: KeyedTable(spark, str(tmp_path / "table"), "k INT, v STRING", ["k"])


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from a mapping; a None value marks the key as deleted."""
    schema = "k INT, v STRING, _deleted BOOLEAN"
    return lambda values: create_small_frame(
        spark, [(k, v, v is None) for k, v in values.items()], schema
    )


def content(df) -> dict:
    pairs = df.select("k", "v").collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_new_table_is_empty(open_table):
    assert open_table().is_empty()
    assert open_table().read().dtypes == [("k", "int"), ("v", "string")]
    assert content(open_table().read()) == {}


@pytest.mark.usefixtures("at_both_sizes")
def test_insert_absent_skips_existing_keys(open_table, rows):
    open_table().insert_absent(rows({1: "a"}))
    result = open_table().insert_absent(rows({1: "b", 2: "b"}))
    assert (content(result.offered), content(result.inserted)) == (
        {1: "b", 2: "b"},
        {2: "b"},
    )
    open_table().insert_absent(rows({2: "c"}))
    assert content(open_table().read()) == {1: "a", 2: "b"}
    assert open_table().manifest().version == 2


def test_keys_can_be_updated_deleted_and_reinserted(open_table, rows):
    table = open_table()
    table.insert_absent(rows({1: "a", 2: "a", 3: "a"}))
    initial_df = table.read()
    table.upsert(rows({1: "b", 2: None, 4: "b"}))
    table.upsert(rows({1: "c", 4: None}))
    table.insert_absent(rows({1: "d", 2: "d"}))
    assert content(table.read()) == {1: "c", 2: "d", 3: "a"}
    table.compact()
    assert content(open_table().read()) == {1: "c", 2: "d", 3: "a"}
    assert (len(table.manifest().parts), len(table.unlisted_parts())) == (1, 4)
    assert content(initial_df) == {1: "a", 2: "a", 3: "a"}


def test_tracks_progress_and_changes_across_versions(open_table, rows):
    table = open_table()
    for version in range(1, 6):
        table.upsert(rows({version: "a"}), {"feed": version})
    table.upsert(rows({}), {"other": 7})
    assert open_table().manifest().progress == {"feed": 5, "other": 7}
    assert content(table.written_since(3, table.manifest())) == {4: "a", 5: "a"}
    table.compact()
    assert content(table.written_since(6, table.manifest())) == {}
    assert content(table.written_since(3, table.manifest())) == {4: "a", 5: "a"}


def test_adopted_data_is_read_in_place_and_never_changed(open_table, rows, tmp_path):
    source_dir = tmp_path / "source"
    rows({1: "a", 2: "a"}).drop("_deleted").write.parquet(str(source_dir))
    original_files = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = open_table()
    table.adopt(str(source_dir))
    table.upsert(rows({1: "b"}))
    assert content(table.read()) == {1: "b", 2: "a"}
    table.compact()
    assert original_files == {path: path.read_bytes() for path in source_dir.iterdir()}
    with pytest.raises(LakeError, match="new table"):
        table.adopt(str(source_dir))


def test_failed_write_leaves_table_unchanged(open_table, rows):
    table = open_table()
    table.insert_absent(rows({1: "a", 2: "a"}))
    with pytest.raises(PySparkException):
        table.rewrite(
            lambda df: df.selectExpr("k", "IF(k = 2, raise_error('stop'), 'b') AS v")
        )
    assert content(open_table().read()) == {1: "a", 2: "a"}


def test_rewrite_preserves_concurrent_upsert_without_retrying(open_table, rows):
    open_table().insert_absent(rows({1: "a", 2: "a"}))
    attempts = []

    def transform_with_concurrent_upsert(df):
        attempts.append(open_table().upsert(rows({2: "hot", 3: "hot"})))
        return df.selectExpr("k", "v || v AS v")

    open_table().rewrite(transform_with_concurrent_upsert)
    assert content(open_table().read()) == {1: "aa", 2: "hot", 3: "hot"}
    assert len(attempts) == 1


def test_rewrite_retries_after_concurrent_insert(open_table, rows):
    open_table().insert_absent(rows({1: "a"}))

    def transform_with_concurrent_insert(df):
        open_table().insert_absent(rows({2: "b"}))
        return df.selectExpr("k", "v || v AS v")

    open_table().rewrite(transform_with_concurrent_insert)
    assert content(open_table().read()) == {1: "aa", 2: "bb"}


def test_raises_write_conflict_after_max_attempts(open_table, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "_MAX_ATTEMPTS", 2)
    open_table().insert_absent(rows({1: "a"}))
    with pytest.raises(WriteConflictError):
        open_table().update(lambda existing_df: open_table().rewrite(lambda df: df))


def test_concurrent_writers_do_not_lose_or_duplicate_rows(spark, open_table, rows):
    def make_writer(writer_id):
        def write():
            inserted_count = (
                open_table()
                .insert_absent(rows({0: "shared", writer_id: "own"}))
                .inserted.count()
            )
            open_table().upsert(rows({-writer_id: "hot"}))
            return inserted_count

        return write

    assert sum(run_concurrently(spark, *map(make_writer, range(1, 6)))) == 6
    assert sorted(content(open_table().read())) == list(range(-5, 6))


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            get_shared_dir(spark).removeprefix("file:")
        )
    assert not file.exists()
