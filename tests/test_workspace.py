"""Run folders live below the session's shared checkpoint directory and never collide."""

from __future__ import annotations

from pacelake.workspace import checkpoint_root, run_folder


def test_run_folders_are_unique_and_below_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")
