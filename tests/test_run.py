import os

import pytest

from tidemark import run


def test_runner_writes_a_job_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "alerts")
    run.main(["anomaly_detector", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).columns == ["token", "first_alert_tick", "running"]


@pytest.mark.parametrize("name", ["no_such_job", "detect", "DataFrame", "lines_stream"])
def test_runner_rejects_what_is_no_job(name):
    with pytest.raises(SystemExit):
        run.find_job(name)


def test_runner_passes_job_parameters(spark, data_dir, tmp_path):
    out = str(tmp_path / "late")
    run.main(["late_lines", os.path.join(data_dir, "sf0.001"), out, "--param", "delay_s=0"])
    late = spark.read.parquet(out)
    assert late.columns == ["file", "row", "ts", "line", "watermark", "late_windows"]
    assert late.count() > 0
