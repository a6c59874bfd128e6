"""Typing delivered text lines: edge cases, a brute-force cross-check, file reads."""

from collections import Counter
from pathlib import Path

from conftest import data_dir

import brute
from strata.plans import reports as R
from strata.schemas import BRONZE
from strata.sources.delivery import LINES_SCHEMA, read_delivery_files, type_lines


def _typed(spark, lines, table):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], LINES_SCHEMA)
    return type_lines(df, BRONZE[table]).orderBy("line_no").collect()


def test_sales_line_edge_cases(spark):
    # Made-up sales lines for the test, several deliberately malformed.
    lines = [
        "SO1,P-1,11000,20240101,2024-01-09,20240115,50,2,25",      # good, both date forms
        'SO2,"P-2 ",,20240101,,,,,',                                # quotes and spaces kept, empty -> NULL
        "SO3,P-1,11000,20240101,2024-01-09,2024-01-15,50,2",       # one field short
        "SO4,P-1,1x,20240101,2024-01-09,2024-01-15,50,2,25",       # bad integer
        "SO5,P-1,11000,2147483648,2024-01-09,2024-01-15,50,2,25",  # int out of range
        "SO6,P-1,11000,20240101,2023-02-30,2024-01-15,50,2,25",    # impossible date
        "SO7," + "P" * 51 + ",x,20240101,2023-02-30,2024-01-15,50,2,25",  # too long wins (first field)
        "SO8,P-1,+12,-5,2024-1-09,2024-01-15,50,2,25",             # signed ints ok, short date bad
    ]
    got = _typed(spark, lines, "crm_sales_details")
    reasons = [r["reason"] for r in got]
    assert reasons == [None, None, "field_count", "bad_integer", "bad_integer", "bad_date", "too_long", "bad_date"]
    assert got[0]["sls_ship_date"].isoformat() == "2024-01-09"
    assert got[0]["sls_due_date"].isoformat() == "2024-01-15"
    assert got[1]["sls_prd_key"] == '"P-2 "' and got[1]["sls_cust_id"] is None
    assert all(got[2][c] is None for c in BRONZE["crm_sales_details"].names)


def test_typing_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    raw = [tuple(r) for r in spark.read.parquet(f"{folder}/extract_lines.parquet").collect()]
    accepted, rejects = brute.type_delivery(raw)
    got_rejects = Counter(tuple(r) for r in R.ingest_rejects(spark, folder).collect())
    assert got_rejects == Counter(rejects)
    got_sales = Counter(tuple(r) for r in R.typed_sales_from_file(spark, folder).collect())
    assert got_sales == Counter(accepted["crm_sales_details"])
    assert len(rejects) > 0


def test_read_delivery_files_crlf(spark, scratch_dir):
    # A made-up delivery of the six files with Windows line ends.
    folder = Path(scratch_dir)
    files = {
        "cust_info.csv": "id,key,f,l,m,g,d\r\n1,CX1, Ann ,Lee,M,F,2020-01-01\r\n",
        "prd_info.csv": "a,b,c,d,e,f,g\r\n1,CP-TN-TN1,Tent,10,R ,2020-01-01,\r\n",
        "sales_details.csv": "h\r\nSO1,TN1,1,20200105,2020-01-09,2020-01-10,10,1,10\r\n",
        "CUST_AZ12.csv": "h\r\nNASCX1,1990-05-05,F\r\n",
        "LOC_A101.csv": "h\r\nCX-1,DE\r\n",
        "PX_CAT_G1V2.csv": "h\r\nCP_TN,Camping,Tents,Yes",
    }
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    lines = read_delivery_files(spark, str(folder))
    typed = type_lines(lines.where("file_name = 'cust_info.csv' AND line NOT LIKE 'id,%'"), BRONZE["crm_cust_info"])
    row = typed.collect()[0]
    assert row["reason"] is None and row["cst_firstname"] == " Ann " and row["cst_create_date"].year == 2020
    assert lines.count() == 12
