from reelhouse import __version__
from reelhouse.session import checkpoint_root, fresh_dir, source_tag, work_dir


def test_state_lives_under_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")
    assert work_dir(spark, "a", "b") == f"{configured.rstrip('/')}/reelhouse/{__version__}/a/b"


def test_run_folders_are_new_each_time_and_source_tags_are_stable(spark):
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
    assert source_tag("/lake/rentals/") == source_tag("/lake/rentals") != source_tag("/lake/other")
