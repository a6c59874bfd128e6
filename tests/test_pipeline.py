"""Load jobs: full refreshes, reject limits, rerun safety, run log, staged replace."""

import os

import pytest
from pyspark.sql import functions as F
from conftest import data_dir

import brute
from strata.plans import pipeline as P
from strata.plans import reports as R
from strata.schemas import BRONZE, SOURCE_FILES, TABLE_ORDER
from strata.sources.delivery import LINES_SCHEMA, read_delivery_files
from strata.sources.tables import BRONZE_LAYER, GOLD_LAYER, SILVER_LAYER, Warehouse

AS_OF = "2026-01-01 00:00:00"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_load_bronze_matches_brute_force(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines = R.delivery_lines(spark, folder)
    wh = Warehouse(spark, scratch_dir)
    loads = P.load_bronze(lines, wh, max_errors=1000)
    accepted, rejects = brute.type_delivery([tuple(r) for r in lines.collect()])
    for load in loads:
        table = load.target_table
        expected = sorted((a[1:] for a in accepted[table]), key=str)
        assert _rows(wh.read(BRONZE_LAYER, table)) == expected
        assert load.rows_loaded == len(expected)
        assert load.rows_rejected == sum(1 for r in rejects if r[0] == load.file_name)
    assert [x.file_name for x in loads] == [f for f, _ in SOURCE_FILES]


def test_file_over_reject_limit_keeps_old_table(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    good = [("PX_CAT_G1V2.csv", 1, "ID,CAT,SUBCAT,MAINTENANCE"), ("PX_CAT_G1V2.csv", 2, "CP_TN,Camping,Tents,Yes")]
    P.load_bronze(spark.createDataFrame(good, LINES_SCHEMA), wh, max_errors=0)
    before = _rows(wh.read(BRONZE_LAYER, "erp_px_cat_g1v2"))
    assert before == [("CP_TN", "Camping", "Tents", "Yes")]
    # Made-up delivery with one malformed line.
    bad = good[:1] + [("PX_CAT_G1V2.csv", 2, "CP_XX,too,many,fields,here"), ("PX_CAT_G1V2.csv", 3, "CP_SB,Camping,Bags,No")]
    loads = P.load_bronze(spark.createDataFrame(bad, LINES_SCHEMA), wh, max_errors=0)
    cat = [x for x in loads if x.target_table == "erp_px_cat_g1v2"][0]
    assert (cat.status, cat.rows_rejected) == ("failed", 1)
    assert _rows(wh.read(BRONZE_LAYER, "erp_px_cat_g1v2")) == before
    rejected = wh.read("rejects", "erp_px_cat_g1v2").collect()
    assert [(r["line_no"], r["reason"]) for r in rejected] == [(2, "field_count")]


def test_refresh_stops_before_silver_on_failed_file(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    # Made-up customer file whose only data line is malformed.
    lines = [("cust_info.csv", 1, "h"), ("cust_info.csv", 2, "not,enough")]
    with pytest.raises(P.LoadError):
        P.refresh_warehouse(spark.createDataFrame(lines, LINES_SCHEMA), wh, AS_OF, max_errors=0)
    assert not wh.exists(SILVER_LAYER, "crm_cust_info")
    log = P.read_run_log(wh).collect()
    assert any(r["status"] == "failed" for r in log)


def test_silver_rerun_gives_same_tables(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, scratch_dir)
    raw = {t: R.bronze(spark, folder, t) for t in TABLE_ORDER}
    first = P.load_silver(raw, wh, AS_OF)
    snap = {t: _rows(wh.read(SILVER_LAYER, t)) for t in TABLE_ORDER}
    second = P.load_silver(raw, wh, AS_OF)
    assert first == second
    assert {t: _rows(wh.read(SILVER_LAYER, t)) for t in TABLE_ORDER} == snap
    for load in first:
        if load.table_name != "crm_cust_info":
            assert load.rows_read == load.rows_written
    assert all(r["dwh_create_date"].isoformat(sep=" ") == AS_OF for r in wh.read(SILVER_LAYER, "crm_sales_details").select("dwh_create_date").distinct().collect())


def test_publish_gold_keys_exist_in_dimensions(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, scratch_dir)
    P.load_silver({t: R.bronze(spark, folder, t) for t in TABLE_ORDER}, wh, AS_OF)
    counts = P.publish_gold(wh)
    fact = wh.read(GOLD_LAYER, "fact_sales")
    dp = wh.read(GOLD_LAYER, "dim_products")
    dc = wh.read(GOLD_LAYER, "dim_customers")
    assert fact.join(dp, "product_key", "left_anti").where(F.col("product_key").isNotNull()).count() == 0
    assert fact.join(dc, "customer_key", "left_anti").where(F.col("customer_key").isNotNull()).count() == 0
    assert counts["fact_sales"] >= R.bronze(spark, folder, "crm_sales_details").count()
    assert sorted(r[0] for r in dc.select("customer_key").collect()) == list(range(1, counts["dim_customers"] + 1))
    assert dc.schema["customer_key"].dataType.simpleString() == "bigint"


def test_refresh_twice_is_identical_and_log_appends(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, scratch_dir)
    lines = R.delivery_lines(spark, folder)
    one = P.refresh_warehouse(lines, wh, AS_OF)
    snap = {t: _rows(wh.read(GOLD_LAYER, t)) for t in P.GOLD_OBJECTS}
    two = P.refresh_warehouse(lines, wh, AS_OF)
    assert one == two
    assert {t: _rows(wh.read(GOLD_LAYER, t)) for t in P.GOLD_OBJECTS} == snap
    log = P.read_run_log(wh)
    assert log.select("run_id").distinct().count() == 2
    # six bronze, six silver, three gold table rows and three layer rows per run
    assert log.count() == 2 * (6 + 6 + 3 + 3)
    # the gold counts equal publishing gold from the bronze the delivery produced
    wh2 = Warehouse(spark, scratch_dir + "/again")
    P.load_silver({t: wh.read(BRONZE_LAYER, t, BRONZE[t]) for t in TABLE_ORDER}, wh2, AS_OF)
    assert P.publish_gold(wh2) == one


def test_load_run_log_report(spark):
    log = R.load_run_log(spark, data_dir("sf0.001"))
    rows = log.collect()
    assert len(rows) == 14
    assert sum(1 for r in rows if r["table_name"] is None) == 2
    assert all(r["status"] == "ok" and r["error_message"] is None for r in rows)
    assert all(r["seconds"] >= 0 for r in rows)


def test_staged_replace_keeps_old_rows_on_failure(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    old = spark.createDataFrame([(1, "old"), (1, "old")], "id int, v string")
    assert wh.replace(BRONZE_LAYER, "t", old) == 2
    failing = spark.createDataFrame([(2, "x")], "id int, v string").select(
        "id", F.raise_error(F.lit("made-up failure for the test")).cast("string").alias("v")
    )
    with pytest.raises(Exception):
        wh.replace(BRONZE_LAYER, "t", failing)
    assert _rows(wh.read(BRONZE_LAYER, "t")) == [(1, "old"), (1, "old")]
    new = spark.createDataFrame([(3, "new")], "id int, v string")
    wh.replace(BRONZE_LAYER, "t", new)
    wh.replace(BRONZE_LAYER, "t", new)
    assert _rows(wh.read(BRONZE_LAYER, "t")) == [(3, "new")]


def test_refresh_from_csv_files_equals_refresh_from_lines(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines = R.delivery_lines(spark, folder)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    for file_name, _ in SOURCE_FILES:
        rows = lines.where(F.col("file_name") == file_name).orderBy("line_no").collect()
        with open(f"{landing}/{file_name}", "w", encoding="utf-8", newline="") as out:
            out.write("\r\n".join(r["line"] for r in rows) + "\r\n")
    from_files = Warehouse(spark, f"{scratch_dir}/from_files")
    from_lines = Warehouse(spark, f"{scratch_dir}/from_lines")
    a = P.refresh_warehouse(read_delivery_files(spark, landing), from_files, AS_OF)
    b = P.refresh_warehouse(lines, from_lines, AS_OF)
    assert a == b
    for table in P.GOLD_OBJECTS:
        assert _rows(from_files.read(GOLD_LAYER, table)) == _rows(from_lines.read(GOLD_LAYER, table))


def test_silver_stops_at_first_failing_table(spark, scratch_dir):
    # Strict date parsing fails on the sales table, which holds impossible dates.
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, scratch_dir)
    raw = {t: R.bronze(spark, folder, t) for t in TABLE_ORDER}
    for t in TABLE_ORDER:
        wh.replace(SILVER_LAYER, t, raw[t].limit(0).select(*raw[t].columns))
    log = P.RunLog(wh)
    with pytest.raises(P.LoadError, match="crm_sales_details"):
        P.load_silver(raw, wh, AS_OF, log=log, strict_dates=True)
    log.flush()
    assert wh.read(SILVER_LAYER, "crm_cust_info").count() > 0
    assert wh.read(SILVER_LAYER, "crm_prd_info").count() > 0
    assert wh.read(SILVER_LAYER, "crm_sales_details").count() == 0
    assert wh.read(SILVER_LAYER, "erp_cust_az12").count() == 0
    failed = [r for r in P.read_run_log(wh).collect() if r["status"] == "failed"]
    assert {r["table_name"] for r in failed} == {"crm_sales_details", None}
    assert all("impossible yyyyMMdd date" in r["error_message"] for r in failed)


def test_replace_with_empty_result_empties_the_table(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.replace(SILVER_LAYER, "t", spark.createDataFrame([(1, "a")], "id int, v string"))
    assert wh.replace(SILVER_LAYER, "t", spark.createDataFrame([], "id int, v string")) == 0
    empty = wh.read(SILVER_LAYER, "t")
    assert empty.count() == 0 and empty.columns == ["id", "v"]
    assert wh.replace(SILVER_LAYER, "t", spark.createDataFrame([(2, "b")], "id int, v string")) == 1
    assert _rows(wh.read(SILVER_LAYER, "t")) == [(2, "b")]


def test_failed_bronze_steps_are_logged(spark, scratch_dir, monkeypatch):
    folder = data_dir("sf0.001")
    log = R.load_run_log(spark, folder, warehouse=f"{scratch_dir}/strict", max_errors=0).collect()
    assert {r["layer"] for r in log} == {"bronze"} and "failed" in {r["status"] for r in log}

    stage = Warehouse.stage

    def broken(self, layer, table, rows):
        if table == "crm_prd_info":
            raise OSError("disk is full")
        return stage(self, layer, table, rows)

    monkeypatch.setattr(Warehouse, "stage", broken)
    log = {r["table_name"]: r for r in R.load_run_log(spark, folder, warehouse=f"{scratch_dir}/raising").collect()}
    assert log["crm_prd_info"]["status"] == "failed" and "disk is full" in log["crm_prd_info"]["error_message"]
    assert log["crm_cust_info"]["status"] == "ok" and log[None]["status"] == "failed"


def _broken(*args, **kwargs):
    raise ValueError("made-up failure")


def test_failed_silver_steps_are_reported(spark, scratch_dir, monkeypatch):
    folder = data_dir("sf0.001")
    monkeypatch.setitem(P.SILVER_MODELS, "erp_cust_az12", _broken)
    steps = R.load_run_log(spark, folder, warehouse=scratch_dir).where("layer = 'silver'").collect()
    assert {(r.table_name, r.status) for r in steps} == {
        ("crm_cust_info", "ok"), ("crm_prd_info", "ok"), ("crm_sales_details", "ok"), ("erp_cust_az12", "failed"), (None, "failed"),
    }
    assert all("made-up failure" in r.error_message for r in steps if r.status == "failed")
    monkeypatch.setitem(P.SILVER_MODELS, "crm_sales_details", _broken)
    for _ in range(2):
        rows = {r.table_name: r for r in R.silver_load_errors(spark, folder, warehouse=scratch_dir).collect()}
        assert [rows[t].status for t in P.TABLE_ORDER] == ["loaded", "loaded", "failed", "not_run", "not_run", "not_run"]
        failed = rows["crm_sales_details"]
        assert (failed.error_message, failed.error_number, failed.error_state) == ("made-up failure", P.STEP_RAISED, 1)
        assert all(r.error_message is r.error_number is r.error_state is None for t, r in rows.items() if r is not failed)
    assert P.read_silver_steps(Warehouse(spark, scratch_dir)).count() == 18
