"""The batch command lines write their results to new folders."""

import glob
import tempfile

from podium.plans import report, run
from tests.conftest import data_dir


def test_report_command_writes_text_lines(spark):
    out = tempfile.mkdtemp(prefix="podium-cli-") + "/report"
    report.main(["--source", "records", "--input", data_dir("sf0.001"), "--output", out,
                 "--format", "text"])
    lines = [line for f in sorted(glob.glob(f"{out}/*.txt")) for line in open(f, encoding="utf-8")]
    assert lines[-2].startswith("Best Group: ") and lines[-1].startswith("Top Three: ")
    assert len(lines) == report.report_lines(
        report.build(spark.read.parquet(f"{data_dir('sf0.001')}/score_records.parquet"))).count()


def test_run_command_writes_any_job(spark):
    out = tempfile.mkdtemp(prefix="podium-cli-") + "/versions"
    run.main(["player_versions", "--input", data_dir("sf0.001"), "--output", out])
    from podium.plans import jobs
    assert spark.read.parquet(out).count() == jobs.player_versions(spark, data_dir("sf0.001")).count()
    assert "records_report" in run.available()
