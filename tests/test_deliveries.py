"""Deliveries against stored tables, the published schemas and the error log."""

from collections import Counter
from datetime import date

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from strata import config
from strata.plans import deliveries as D
from strata.plans import gold as G
from strata.plans import pipeline as P
from strata.plans import reports as R
from strata.schemas import BRONZE, TABLE_ORDER
from strata.sources.delivery import LINES_SCHEMA
from strata.sources.tables import GOLD_LAYER, SILVER_LAYER, Warehouse


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_failed_star_leaves_the_whole_former_one(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    catalog = R.warehouse_catalog(spark, data_dir("sf0.001"), warehouse=scratch_dir).collect()
    assert len({(r["schema_name"], r["object_name"]) for r in catalog}) == 15
    before = {t: _rows(wh.read(GOLD_LAYER, t)) for t in P.GOLD_OBJECTS}
    counts = {r["object_name"]: r["row_count"] for r in catalog if r["schema_name"] == "gold"}
    assert counts == {t: sum(rows.values()) for t, rows in before.items()}

    customers = wh.read(SILVER_LAYER, "crm_cust_info")
    wh.replace(SILVER_LAYER, "crm_cust_info", customers.where("cst_id % 2 = 0").checkpoint())
    with monkeypatch.context() as broken:
        broken.setattr(G, "fact_sales", lambda *tables: tables[0].select(F.raise_error(F.lit("made-up failure"))))
        with pytest.raises(P.LoadError):
            P.publish_gold(wh)
    reader = spark.newSession()
    assert {t: _rows(wh.read(GOLD_LAYER, t)) for t in P.GOLD_OBJECTS} == before
    assert {t: _rows(reader.table(f"gold.{t}")) for t in P.GOLD_OBJECTS} == before

    for _ in range(2):  # both slots in turn
        now = P.publish_gold(wh)
        assert now["dim_customers"] < counts["dim_customers"]
        assert {t: reader.table(f"gold.{t}").count() for t in P.GOLD_OBJECTS} == now


def test_sales_are_appended_by_name(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, scratch_dir)
    earlier = R.silver(spark, folder, "crm_sales_details", "2025-01-01 00:00:00")
    wh.replace(SILVER_LAYER, "crm_sales_details", earlier.select(*reversed(earlier.columns)))
    after = R.append_sales_delivery(spark, folder, warehouse=scratch_dir).select(*earlier.columns)
    added = _rows(after) - _rows(earlier)
    assert _rows(earlier) <= _rows(after)
    assert sum(added.values()) == R.typed_sales_from_file(spark, folder).count()
    assert {row[-1].year for row in added} == {2026}
    rejects = R.ingest_rejects(spark, folder).where("file_name = 'sales_details.csv'")
    kept = wh.read("rejects", "appended_sales")
    assert _rows(kept.drop("delivery_id")) == _rows(rejects)
    once = kept.count()
    R.append_sales_delivery(spark, folder, warehouse=scratch_dir)
    again = wh.read("rejects", "appended_sales")
    assert again.count() == 2 * once and again.select("delivery_id").distinct().count() == 2


def test_customers_keep_their_keys(spark, scratch_dir):
    def customers(*rows):
        return spark.createDataFrame([(i, k, None, None, None, None, d) for i, k, d in rows], BRONZE["crm_cust_info"])

    wh = Warehouse(spark, scratch_dir)
    old, new = date(2024, 1, 1), date(2025, 1, 1)
    D.update_customers(customers((5, "a", new), (2, "b", None), (9, "c", old), (9, "older", None), (None, "x", new)), wh)
    extract = customers((5, "A", old), (2, "B", None), (7, "D", None), (1, "E", new), (1, "older", old))
    result = [(r["cst_id"], r["customer_key"], r["change"], r["cst_key"]) for r in D.update_customers(extract, wh).collect()]
    assert sorted(result) == [
        (1, 4, "added", "E"), (2, 1, "replaced", "B"), (5, 2, "kept", "a"), (7, 5, "added", "D"), (9, 3, "kept", "c"),
    ]
    again = D.update_customers(extract, wh).collect()
    assert sorted((r["cst_id"], r["customer_key"]) for r in again) == sorted(r[:2] for r in result)
    assert "added" not in {r["change"] for r in again}


def test_preview_counts_repeats(spark):
    stored = {t: spark.createDataFrame([], BRONZE[t]) for t in TABLE_ORDER}
    stored["erp_loc_a101"] = spark.createDataFrame(
        [("a", "DE"), ("a", "DE"), ("a", "DE"), ("b", None), ("c", ""), ("d", "x")], BRONZE["erp_loc_a101"]
    )
    lines = ["cid,cntry", "a,DE", "a,DE", "b,", "c,", "D,x", "too,many,fields"]
    delivery = spark.createDataFrame([("LOC_A101.csv", i, line) for i, line in enumerate(lines)], LINES_SCHEMA)
    found = {r["table_name"]: tuple(r)[1:] for r in D.preview_changes(delivery, stored).collect()}
    assert found.pop("erp_loc_a101") == (6, 5, 4, 2, 1)
    assert set(found) == set(TABLE_ORDER) - {"erp_loc_a101"} and set(found.values()) == {(0, 0, 0, 0, 0)}


def test_error_log_keeps_earlier_runs(spark, scratch_dir):
    folder = data_dir("sf0.001")
    rejects = R.ingest_rejects(spark, folder).groupBy("file_name").agg(F.count("*"), F.min("line_no")).collect()
    for run in (1, 2):
        errors = R.load_error_log(spark, folder, warehouse=scratch_dir).collect()
        assert sorted((e["rows_rejected"], e["first_rejected_line"]) for e in errors) == sorted(tuple(r)[1:] for r in rejects)
        assert all(e["error_message"] and e["error_number"] and e["error_state"] for e in errors)
        assert P.read_error_log(Warehouse(spark, scratch_dir)).count() == run * len(rejects)


def test_rows_are_compared_by_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(config, "TASK_ROWS", 2)
    stored = {t: spark.createDataFrame([], BRONZE[t]) for t in TABLE_ORDER}
    stored["erp_loc_a101"] = spark.createDataFrame([(f"c{i // 2}", None) for i in range(10)], BRONZE["erp_loc_a101"])
    found = D.preview_changes(spark.createDataFrame([], LINES_SCHEMA), stored)
    assert "RepartitionByExpression [cid" in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r["table_name"]: tuple(r)[1:] for r in found.collect()}["erp_loc_a101"] == (10, 0, 0, 10, 0)
