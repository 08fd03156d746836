from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carewalk import scratch


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir_and_collects_metrics(spark):
    table = scratch.materialize(spark.range(5), total=F.sum("id"))
    assert Path(table.path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (table.count, table.metrics) == (5, {"total": 10})


def test_replace_deletes_old_table_after_writing_new_one(spark):
    old_table = scratch.materialize(spark.range(5))
    new_table = old_table.replace(old_table.rows.filter("id > 2"))
    assert not Path(old_table.path).exists()
    assert new_table.rows.count() == 2


def test_scope_cleans_up_its_own_tables_on_error(spark):
    outer_table = scratch.materialize(spark.range(1))
    with pytest.raises(OSError, match="made-up"), scratch.scope(spark):
        scoped_table = scratch.materialize(outer_table.rows)
        raise OSError("made-up failure")
    assert (Path(outer_table.path).exists(), Path(scoped_table.path).exists()) == (
        True,
        False,
    )


def test_delete_folder_rejects_non_scratch_paths(spark, tmp_path):
    traversal_path = f"{scratch.new_folder(spark, 'x')}/../.."
    for path in (str(tmp_path), spark.conf.get("spark.checkpoint.dir"), traversal_path):
        with pytest.raises(ValueError, match="not a scratch folder"):
            scratch.delete_folder(spark, path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(make_session_without_checkpoint_dir(master), "x")


def test_local_mode_falls_back_to_temp_dir():
    assert scratch.new_folder(
        make_session_without_checkpoint_dir("local[2]"), "x"
    ).startswith("file:")
