"""Working folders come from the session's checkpoint folder."""

from salesmart.workspace import checkpoint_root, new_folder


def test_new_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_folder(spark, "x"), new_folder(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
