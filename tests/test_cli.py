"""The command line lists every job and runs one into Parquet."""

from builders import new_folder, worked_example
from eodlake.__main__ import jobs, main


def test_list_names_every_job_with_a_description(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs()) and all(len(line.split(None, 1)) == 2 for line in out)


def test_run_writes_the_result(spark, tiny, tmp_path):
    target = str(tmp_path / "weekday")
    assert main(["run", "weekday_effect", tiny, "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_report_reads_the_stored_marts(spark, tmp_path):
    root = worked_example(spark, new_folder(tmp_path))
    assert main(["refresh", root, f"{tmp_path}/warehouse", "--out", f"{tmp_path}/counts"]) == 0
    assert main(["report", "top_performers", f"{tmp_path}/warehouse", "--out", f"{tmp_path}/top"]) == 0
    assert {r.symbol for r in spark.read.parquet(f"{tmp_path}/top").collect()} == {"AAA", "BBB", "ZZZ"}
