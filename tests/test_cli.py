from fundlake.__main__ import jobs, main


def test_cli_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs())
    assert {"best_fund_report", "price_reconciliation", "ingest_statements", "streaming_best_fund"} <= set(listed)


def test_cli_runs_a_job(spark, capsys, tmp_path):
    from tests.conftest import sf_dir

    out = str(tmp_path / "best")
    assert main(["run", "best_fund_report", sf_dir("0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
