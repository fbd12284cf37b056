"""Scratch locations come from the session's checkpoint setting and are unique per run."""

import os

from kestrel.session import checkpoint_root, released_scratch, scratch_path, scratch_root
from kestrel.sources.stage import stage_table


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = scratch_root(spark)
    assert root == checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/x-") and b.startswith(root.rstrip("/") + "/x-")


def test_scratch_tables_of_a_block_are_deleted_after_it(spark):
    def folder(path):
        return path.removeprefix("file:")

    kept = scratch_path(spark, "kept")
    stage_table(spark.range(3), kept)
    with released_scratch(spark):
        path = scratch_path(spark, "released")
        assert stage_table(spark.range(3), path).count() == 3 and os.path.isdir(folder(path))
    assert not os.path.exists(folder(path)) and os.path.isdir(folder(kept))
