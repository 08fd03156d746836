from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from carewalk.sources.store import Store, Table, merge_by
from tests.support.compare import assert_same_rows, collect_rows

COUNTS_SCHEMA = "key int, n bigint"
TABLES = {
    "counts": Table(COUNTS_SCHEMA, merge_by("key", n="sum")),
    "log": Table("note string"),
}


def get_active_layers(store, table):
    return {Path(file).parent.name for file in store.read(table).inputFiles()}


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path), TABLES)


def test_multi_table_changes_become_visible_atomically_on_commit(open_store, frame):
    writer = open_store()
    writer.merge("counts", frame([(1, 2), (1, 3)], COUNTS_SCHEMA))
    writer.append("log", frame([["first"]], "note string"))
    assert collect_rows(writer.read("counts")) == [(1, 5)]
    assert open_store().is_new and collect_rows(open_store().read("log")) == []
    writer.commit()
    assert [collect_rows(open_store().read(table)) for table in TABLES] == [
        [(1, 5)],
        [("first",)],
    ]


def test_skips_partially_written_commit(open_store, frame, tmp_path):
    store = open_store()
    store.append("log", frame([["first"]], "note string"))
    store.commit()
    # Simulate a commit record truncated by a crash.
    (tmp_path / "_commits" / "000000002.json").write_text('{"counts": {')

    store = open_store()
    store.append("log", frame([["second"]], "note string"))
    store.commit()
    assert_same_rows(open_store().read("log"), [("first",), ("second",)])


def test_second_concurrent_writer_fails_to_commit(open_store):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.commit()
    with pytest.raises(Py4JJavaError, match="already exists"):
        second_writer.commit()


def test_rejects_directory_owned_by_another_job(spark, open_store, tmp_path):
    open_store().commit()
    with pytest.raises(ValueError, match="belongs to a job"):
        Store(spark, str(tmp_path), {"other": Table("x int")})


def test_small_merges_are_compacted_without_rewriting_large_layer(
    open_store, frame, as_if_large
):
    store = open_store()
    store.merge(
        "counts", frame([(key, 1) for key in range(100)], COUNTS_SCHEMA), about=100
    )
    base_layers = get_active_layers(store, "counts")
    for key in range(8):
        store.merge("counts", frame([(key, 1)], COUNTS_SCHEMA), about=1)
        store.commit()

    active_layers = get_active_layers(store, "counts")
    assert base_layers < active_layers and len(active_layers) <= 3
    assert_same_rows(store.read("counts"), [(key, 1 + (key < 8)) for key in range(100)])
    obsolete_layers = {Path(folder).name for folder in store.obsolete_folders()}
    assert (
        obsolete_layers.isdisjoint(active_layers)
        and len(obsolete_layers | active_layers) == 9
    )


def test_compacts_appended_layers_of_similar_size(open_store, frame, monkeypatch):
    monkeypatch.setattr("carewalk.sources.store.LAYERS_PER_TIER", 3)
    for note in "abcabca":
        store = open_store()
        store.append("log", frame([[note]], "note string"))
        store.commit()
    assert len(get_active_layers(open_store(), "log")) == 3
    assert_same_rows(open_store().read("log"), "abcabca")


def test_reader_keeps_snapshot_when_table_is_replaced(open_store, frame):
    store = open_store()
    store.append("log", frame([["old"]], "note string"))
    store.commit()
    snapshot_df = open_store().read("log")
    store.replace("log", frame([["new"]], "note string"))
    store.commit()
    assert (collect_rows(snapshot_df), collect_rows(open_store().read("log"))) == (
        [("old",)],
        [("new",)],
    )
