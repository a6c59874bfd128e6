"""Reports over a small made-up folder of raw tables, with worked-out results.

The rows hold repeated keys, missing values, other spellings of a key, and orphans.
"""

from datetime import date

import pytest

from strata.plans import reports as R
from strata.schemas import BRONZE

ORDERED, AGAIN, ORPHANED = date(2024, 1, 5), date(2025, 3, 1), date(2025, 3, 2)
ROWS = {
    "crm_cust_info": [
        (1, "CX1", "Ann", "Lee", "M", "F", date(2020, 1, 1)),
        (1, "CX1", "Ann", "Lee", "M", "M", date(2019, 1, 1)),
        (2, "CX2", None, None, None, None, None),
        (None, "CX3", "No", "Id", "S", "M", date(2020, 1, 1)),
    ],
    "crm_prd_info": [
        (1, "AB-CD-X", "x", 1, "R", date(2020, 1, 1), None),
        (2, "AB-CD-X", "x", 2, "R", date(2021, 1, 1), None),
        (3, "EF-GH-Y", "y", 3, None, None, None),
    ],
    "crm_sales_details": [
        ("o1", "X", 1, 20240105, date(2024, 1, 8), date(2024, 1, 7), 10, 1, 10),
        ("o1", "x ", 1, 20240105, date(2024, 1, 17), date(2024, 1, 7), 10, 1, 10),
        ("o2", "Y", 1, 20250301, None, date(2025, 3, 5), 5, 1, 5),
        ("o3", "Z", 7, 20250302, date(2025, 3, 3), date(2025, 3, 5), None, 2, 4),
        ("o4", None, None, 0, None, None, 3, 1, 3),
    ],
    "erp_cust_az12": [("NASCX1", None, "Male"), ("cx2 ", None, "F"), ("NASCX3", None, None), ("NASCX9", None, "M")],
    "erp_loc_a101": [("CX-1", "DE"), ("CX-8", None), ("CX-8", None)],
    "erp_px_cat_g1v2": [("ab_cd", "Cat", "Sub", "Yes")],
}


@pytest.mark.parametrize(("report", "expected"), [
    (R.customer_order_counts, {(1, 2, 3, 25, ORDERED, AGAIN), (7, 1, 1, 8, ORPHANED, ORPHANED), (None, 1, 1, 3, None, None)}),
    (R.customer_cohorts, {(2024, 2024, 1, 2, 20), (2024, 2025, 1, 1, 5), (2025, 2025, 1, 1, 8)}),
    (R.late_deliveries_by_year, {(2024, 2, 2, 11, 10), (2025, 2, 0, None, None), (None, 1, 0, None, None)}),
    (R.orphan_references, {
        ("demographics_customer", "CX3", 1), ("demographics_customer", "CX9", 1), ("location_customer", "CX8", 2),
        ("sales_customer", "7", 1), ("sales_product", "Z", 1),
    }),
    (R.gender_conflict_profile, {("Female", "Male", "Female"), ("Unknown", "Female", "Female")}),
    (R.unmatched_product_categories, {("EF_GH", 1, 1)}),
], ids=lambda value: getattr(value, "__name__", ""))
def test_report(spark, scratch_dir, report, expected):
    for table, rows in ROWS.items():
        spark.createDataFrame(rows, BRONZE[table]).write.parquet(f"{scratch_dir}/{table}.parquet")
    found = [tuple(row) for row in report(spark, scratch_dir).collect()]
    assert set(found) == expected and len(found) == len(expected)
