"""Incremental sales ingest: drained result equals the batch rule; restarts lose nothing."""

import os
from collections import Counter
from pathlib import Path

from conftest import data_dir

from strata.plans import reports as R
from strata.plans.silver import silver_sales
from strata.schemas import BRONZE
from strata.sources.delivery import LINES_SCHEMA
from strata.streaming.sales_ingest import SalesIngest

AS_OF = "2026-01-01 00:00:00"


def _expected(spark, folder):
    typed = R.typed_sales_from_file(spark, folder).select(*BRONZE["crm_sales_details"].names)
    return Counter(tuple(r) for r in silver_sales(typed, AS_OF).collect())


def test_stream_equals_batch_rule(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = R.incremental_sales_ingest(spark, folder, AS_OF, output=scratch_dir)
    assert Counter(tuple(r) for r in out.collect()) == _expected(spark, folder)


def test_stream_resumes_without_loss_or_repeats(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines = R.delivery_lines(spark, folder)
    source = Path(scratch_dir) / "source"
    source.mkdir()
    ordered = lines.orderBy("line_no").collect()
    third = len(ordered) // 3
    batches = [ordered[:third], ordered[third:2 * third], ordered[2 * third:]]

    def deliver(i):
        written = f"{scratch_dir}/written/part{i}"
        spark.createDataFrame(batches[i], LINES_SCHEMA).coalesce(1).write.parquet(written)
        for f in Path(written).glob("*.parquet"):
            os.link(f, source / f"delivery_{i}_{f.name}")

    def ingest():
        return SalesIngest(spark, str(source), f"{scratch_dir}/out", f"{scratch_dir}/ckpt", AS_OF,
                           max_files_per_trigger=1, file_glob="delivery_*.parquet")

    deliver(0)
    ingest().run()
    deliver(1)
    ingest().run()
    # A stop after a batch wrote its rows but before it was committed: the batch is replayed.
    commits = sorted(Path(f"{scratch_dir}/ckpt/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    crc = last.with_name(f".{last.name}.crc")
    if crc.exists():
        crc.unlink()
    deliver(2)
    stream = ingest()
    stream.run()
    got = Counter(tuple(r) for r in stream.rows().collect())
    assert got == _expected(spark, folder)
    rejects = stream.rejects().collect()
    assert all(r["file_name"] == "sales_details.csv" and r["reason"] for r in rejects)


def test_a_folder_of_part_files_with_the_header_last(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines = R.delivery_lines(spark, folder).repartitionByRange(3, "file_name", "line_no").cache()
    lines.sort("line_no", ascending=False).write.parquet(f"{scratch_dir}/in/extract_lines.parquet")
    whole = R.incremental_sales_ingest(spark, f"{scratch_dir}/in", AS_OF, output=f"{scratch_dir}/whole")
    assert Counter(tuple(r) for r in whole.collect()) == _expected(spark, folder)
    one_by_one = SalesIngest(spark, f"{scratch_dir}/late", f"{scratch_dir}/out", f"{scratch_dir}/ckpt", AS_OF)
    middle = lines.where("file_name = 'sales_details.csv'").selectExpr("percentile(line_no, 0.5)").first()[0]
    for part in (f"line_no >= {middle}", f"line_no < {middle}"):
        lines.where(part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/late")
        one_by_one.run()
    assert Counter(tuple(r) for r in one_by_one.rows().collect()) == _expected(spark, folder)
