"""The command-line runner."""

import os

from souk.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) > 60
    assert any(line.startswith("city_revenue: ") for line in listed)


def test_runs_a_job_into_a_new_folder(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "stockout")
    assert main(["stockout_risk", os.path.join(data_dir, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["product_name", "stock_quantity", "times_ordered",
                               "total_units_sold"]
    assert written.count() > 0
