from tidemark.session import run_dir, shared_dir


def test_work_goes_under_the_configured_shared_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folder = shared_dir(spark)
    assert folder
    if configured:
        assert configured.rstrip("/").endswith(folder.split(":", 1)[-1].rstrip("/")) or folder == configured.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(folder)
