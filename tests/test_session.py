"""Session helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

from marketlens.session import checkpoint_dir, cut_lineage


def test_checkpoint_folder_is_set_once_and_reused(spark):
    first = checkpoint_dir(spark)
    assert first and checkpoint_dir(spark) == first
    assert spark.sparkContext.getCheckpointDir()


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df.where("twice >= 132"))
    assert cut.count() == 34 and cut.where("twice != id * 2").count() == 0
