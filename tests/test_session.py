"""Where jobs write: the shared folder comes from the session, each input
gets its own stable job folder, and streams take a new folder per run."""

from skyfold.session import job_dir, shared_dir


def test_job_folders(spark):
    root = shared_dir(spark)
    a = job_dir(spark, "org_cost_report", source="/data/export-a")
    b = job_dir(spark, "org_cost_report", source="/data/export-b/")
    assert a.startswith(root) and a != b
    assert job_dir(spark, "org_cost_report", source="/data/export-a/") == a
    fresh1, fresh2 = job_dir(spark, "relay", fresh=True), job_dir(spark, "relay", fresh=True)
    assert fresh1 != fresh2 and fresh1.startswith(f"{root}/skyfold/relay/run-")


def test_output_setting_wins_over_checkpoint_dir(spark):
    previous = spark.conf.get("skyfold.output.dir")
    spark.conf.set("skyfold.output.dir", "/shared/reports/")
    try:
        assert shared_dir(spark) == "/shared/reports"
    finally:
        spark.conf.set("skyfold.output.dir", previous)
