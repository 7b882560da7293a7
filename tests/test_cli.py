"""The command line runs a job into a folder and writes report files."""

import glob
import os

from auditlens.__main__ import job_names, main


def test_list_and_run(spark, data_root, scratch):
    assert "daily_report" in job_names() and "event_date_span" not in job_names()
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "links")
    assert main(["run", "link_column", folder, "--output", out, "--format", "json", "--base", "https://h.example"]) == 0
    written = spark.read.json(out)
    assert written.count() == spark.read.parquet(os.path.join(folder, "saved_queries.parquet")).count()
    assert main(["report", folder, os.path.join(scratch, "report"), "--first-day", "2024-03-30", "--last-day", "2024-03-31"]) == 0
    assert len(glob.glob(os.path.join(scratch, "report", "pages", "report_date=*"))) == 2
