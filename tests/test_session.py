from fundlake.session import checkpoint_dir, new_run_dir


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
