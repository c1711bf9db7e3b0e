from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from inktrail.session import run_concurrently
from inktrail.sources.filesystem import Location
from inktrail.sources.scratch import materialize, scratch_folder, scratch_scope


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark), "conf", {"spark.checkpoint.dir": str(tmp_path)})
    monkeypatch.delitem(spark.__dict__, "conf", raising=False)
    first = scratch_folder(spark)
    second = scratch_folder(spark)
    assert first != second and first.startswith(f"file:{tmp_path}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_dirs_across_threads(spark):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            scratch_folder(spark),
            *run_concurrently(spark, lambda: scratch_folder(spark)),
        ]
    assert [
        Location(spark, path).exists() for path in (unscoped_dir, *scoped_dirs)
    ] == [True, False, False]


def test_materialized_dataframe_is_read_from_files(spark):
    df = materialize(spark.range(10).withColumn("double", F.col("id") * 2))
    assert df.inputFiles() and df.agg(F.sum("double")).first()[0] == 90
