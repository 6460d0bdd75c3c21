"""Session helpers: the shared checkpoint area and fresh scratch folders."""

from __future__ import annotations

from fieldwork.session import checkpoint_root, scratch_path


def test_scratch_paths_live_under_the_checkpoint_area(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_checkpoint_cuts_lineage(spark):
    checkpoint_root(spark)
    df = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count().checkpoint(eager=True)
    assert df.count() == 7
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
