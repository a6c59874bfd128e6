"""The customer history against a plain replay of made-up extracts."""

import random
from datetime import date, timedelta

import pytest

from strata.plans.customer_history import COLUMNS, apply_extract
from strata.schemas import BRONZE
from strata.sources.tables import Warehouse

SCHEMA = BRONZE["crm_cust_info"]


def _row(cst_id, name, created=date(2020, 1, 1)):
    return (cst_id, f"CX{cst_id}", name, None, "M", "", created)


def _found(history):
    return sorted(((r.cst_id, r.valid_from, r.valid_to, r.cst_firstname) for r in history.collect()), key=str)


def test_changes_departures_and_returns(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    draw = random.Random(1)
    days = [date(2026, 1, 1) + timedelta(days=10 * i) for i in range(4)]
    expected, open_ones = [], {}
    for day in days:
        names = {i: draw.choice(["Ann", "Bo", None]) for i in range(40) if draw.random() < 0.7}
        rows = [_row(i, "old", date(2019, 1, 1)) for i in names] + [_row(i, n) for i, n in names.items()] + [_row(None, "nobody")]
        extract = spark.createDataFrame(rows, SCHEMA)
        once = _found(apply_extract(warehouse, extract, day))
        again = _found(apply_extract(warehouse, extract, day))
        for i, (since, name) in list(open_ones.items()):
            if i not in names or names[i] != name:
                expected.append((i, since, day - timedelta(days=1), name))
                del open_ones[i]
        open_ones |= {i: (day, n) for i, n in names.items() if i not in open_ones}
        assert once == again
        assert sorted(again, key=str) == sorted([*expected, *[(i, d, None, n) for i, (d, n) in open_ones.items()]], key=str)
    assert set(warehouse.read("silver", "customer_history").columns) == {*COLUMNS, "valid_from", "valid_to"}


def test_empty_text_is_missing_and_ties_are_settled(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    first = apply_extract(warehouse, spark.createDataFrame([_row(1, ""), _row(2, "A"), _row(2, "B")], SCHEMA), date(2026, 1, 1))
    assert _found(first) == [(1, date(2026, 1, 1), None, None), (2, date(2026, 1, 1), None, "B")]
    later = apply_extract(warehouse, spark.createDataFrame([_row(1, None), _row(2, "B")], SCHEMA), date(2026, 2, 1))
    assert len(_found(later)) == 2


def test_failures_and_late_extracts_change_nothing(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    extract = spark.createDataFrame([_row(1, "Ann")], SCHEMA)
    apply_extract(warehouse, extract, date(2026, 2, 1))
    gone = _found(apply_extract(warehouse, extract.limit(0), date(2026, 3, 1)))
    assert gone == [(1, date(2026, 2, 1), date(2026, 2, 28), "Ann")]
    with pytest.raises(ValueError):
        apply_extract(warehouse, extract, date(2026, 2, 15))
    broken = extract.selectExpr(*[c if c != "cst_firstname" else "raise_error('made up') as cst_firstname" for c in COLUMNS])
    with pytest.raises(Exception, match="made up"):
        apply_extract(warehouse, broken, date(2026, 4, 1))
    assert _found(warehouse.read("silver", "customer_history")) == gone
