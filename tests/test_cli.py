"""The command line runs a report and the whole refresh."""

from pathlib import Path

from conftest import data_dir
from pyspark.sql import functions as F

from strata.__main__ import main
from strata.plans import reports as R


def test_report_command_writes_result(spark, scratch_dir):
    out = f"{scratch_dir}/orphans"
    assert main(["report", "orphan_references", "--tables", data_dir("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == R.orphan_references(spark, data_dir("sf0.001")).count()


def test_refresh_command_from_csv_files(spark, scratch_dir, capsys):
    lines = R.delivery_lines(spark, data_dir("sf0.001"))
    landing = Path(scratch_dir) / "landing"
    landing.mkdir()
    for (name,) in lines.select("file_name").distinct().collect():
        rows = lines.where(F.col("file_name") == name).orderBy("line_no").collect()
        (landing / name).write_text("\n".join(r["line"] for r in rows) + "\n", encoding="utf-8")
    assert main(["refresh", "--delivery", str(landing), "--warehouse", f"{scratch_dir}/wh",
                 "--as-of", "2026-01-01 00:00:00"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"dim_customers", "dim_products", "fact_sales"}
    assert int(printed["fact_sales"]) > 0


def test_unknown_report_is_refused(spark, scratch_dir, capsys):
    assert main(["report", "no_such_report", "--tables", data_dir("sf0.001"), "--output", scratch_dir]) == 2
    assert "unknown report" in capsys.readouterr().err
