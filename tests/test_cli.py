"""The command line runs a job into a Parquet folder and lists every job."""

import os

from reelscope.__main__ import main
from reelscope.jobs import JOBS
from tests.conftest import data_root


def test_list_and_run(spark, tmp_path, capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "word_cloud_short" in listed
    out = str(tmp_path / "preview")
    main(["run", "catalog_preview", "--tables", os.path.join(data_root(), "sf0.001"),
          "--output", out, "--run-date", "2026-06-30"])
    back = spark.read.parquet(out)
    assert back.columns == ["rank", "id", "title", "views"] and back.count() > 0
