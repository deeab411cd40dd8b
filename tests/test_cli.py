"""The command-line runner stores a job's result."""

from storeboard.__main__ import job_names, main
from storeboard.session import AS_OF_CONF


def test_runner_writes_the_result(spark, sf0001, tmp_path):
    assert "dashboard_feed" in job_names() and "_setup" not in job_names()
    out = str(tmp_path / "progress")
    try:
        main(["prog_tot_rev_mtd", "--data", sf0001, "--as-of", "2026-06-20", "--out", out, "--master", "local[2]"])
    finally:
        spark.conf.unset(AS_OF_CONF)
    rows = spark.read.parquet(out).collect()
    assert {r["metric_type"] for r in rows} == {"real", "projected", "stretch"}
