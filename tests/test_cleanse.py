"""Edge cases of the column rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, rule, dtype="string"):
    df = one_col(spark, values, dtype)
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


# Amount and price repair: (sales, quantity, price) -> (sales out, price out).
REPAIRS = [
    ((50, 2, 25), (50, 25)),
    ((None, 2, 25), (50, 25)),
    ((0, 2, 25), (50, 25)),
    ((-50, 2, 25), (50, 25)),
    ((40, 2, 25), (50, 25)),
    ((50, 2, None), (50, 25)),
    ((50, 2, -25), (50, 25)),
    ((40, 2, -25), (50, 20)),
    ((50, 2, 0), (0, 25)),
    ((None, 2, -25), (50, None)),
    ((None, 2, None), (None, None)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((50, 0, None), (50, None)),
    ((50, 0, 25), (0, 25)),
    ((50, None, 25), (50, 25)),
]


def test_repairs_read_raw_values(spark):
    rows = [inp for inp, _ in REPAIRS]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    out = df.select(
        C.repair_amount("s", "q", "p").alias("s2"), C.repair_price("s", "q", "p").alias("p2")
    ).collect()
    assert [tuple(r) for r in out] == [exp for _, exp in REPAIRS]


def test_marital_status_codes(spark):
    got = apply(spark, [" m", "s ", "Married", "", None], lambda c: C.decode_codes(c, C.MARITAL_STATUS))
    assert got == ["Married", "Single", "Unknown", "Unknown", "Unknown"]


def test_crm_gender_accepts_letters_only(spark):
    got = apply(spark, ["f", "Female", " M ", "X"], lambda c: C.decode_codes(c, C.CRM_GENDER))
    assert got == ["Female", "Unknown", "Male", "Unknown"]


def test_erp_gender_accepts_words(spark):
    got = apply(spark, ["f", " female", "MALE", "  ", None], lambda c: C.decode_codes(c, C.ERP_GENDER))
    assert got == ["Female", "Female", "Male", "Unknown", "Unknown"]


def test_country_standardization(spark):
    got = apply(spark, [" de", "usa", "US", "  ", "", None, " france ", "Deutschland"], C.standardize_country)
    assert got == ["Germany", "United States", "United States", "Unknown", "Unknown", "Unknown",
                   "france", "Deutschland"]


def test_split_product_key(spark):
    df = one_col(spark, ["AB-CD-XY-1", "AB", None, "ÀB-CD-É"])
    got = df.select(C.category_id("v"), C.product_number("v")).collect()
    assert [tuple(r) for r in got] == [("AB_CD", "XY-1"), ("AB", ""), (None, None), ("ÀB_CD", "É")]


def test_fill_default_keeps_negatives(spark):
    assert apply(spark, [None, -5, 3], lambda c: C.fill_default(c, 0), "int") == [0, -5, 3]


def test_parse_int_date_lenient(spark):
    got = apply(spark, [20240229, 0, 5489, 202401011, None, 19991231, 20230230, -1234567],
                lambda c: C.parse_int_date(c, strict=False), "int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, dt.date(1999, 12, 31), None, None]


@pytest.mark.parametrize("bad", [20230230, -1234567, 19953631])
def test_parse_int_date_strict_fails(spark, bad):
    df = one_col(spark, [20240229, bad], "int")
    with pytest.raises(Exception, match="impossible yyyyMMdd date"):
        df.select(C.parse_int_date("v", strict=True)).collect()


def test_null_after_as_of(spark):
    as_of = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    got = apply(spark, [dt.date(2026, 1, 2), dt.date(2026, 1, 1), dt.date(1900, 1, 1), None],
                lambda c: C.null_after(c, as_of), "date")
    assert got == [None, dt.date(2026, 1, 1), dt.date(1900, 1, 1), None]


def test_strip_prefix(spark):
    got = apply(spark, ["NASAW1", "nasAW1", "NASNAS1", "XNAS1", "NAS", None], C.strip_prefix)
    assert got == ["AW1", "AW1", "NAS1", "XNAS1", "", None]


def test_strip_separators(spark):
    assert apply(spark, ["AW-00-1", "-"], C.strip_separators) == ["AW001", ""]


def test_prefer_source(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("Unknown", "Female"), (None, "Male"), ("Unknown", None)], "a string, b string"
    )
    got = [r[0] for r in df.select(C.prefer_source("a", "b")).collect()]
    assert got == ["Male", "Female", "Male", "Unknown"]


def test_trim_spaces_only(spark):
    got = apply(spark, ["  a b  ", "\ta\t", "   ", None], C.trim_spaces)
    assert got == ["a b", "\ta\t", "", None]


def test_leading_space_flag(spark):
    got = apply(spark, [" a", "a ", "   ", None, "\ta"], C.has_leading_space)
    assert got == [True, False, False, None, False]


def test_fold_key(spark):
    assert apply(spark, ["cx1 ", " CX1", "Cx1"], C.fold_key) == ["CX1", " CX1", "CX1"]


def test_int_divide_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (5, 0), (None, 3)], "a int, b int")
    got = [r[0] for r in df.select(C.int_divide("a", "b")).collect()]
    assert got == [3, -3, -3, None, None]


def test_seconds_between_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0, 0, 900000), dt.datetime(2026, 1, 1, 0, 0, 1, 100000)),
         (dt.datetime(2026, 1, 1, 0, 0, 0, 100000), dt.datetime(2026, 1, 1, 0, 0, 0, 900000)),
         (dt.datetime(2026, 1, 1, 0, 0, 59), dt.datetime(2026, 1, 1, 0, 2, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(C.seconds_between("a", "b")).collect()] == [1, 0, 61]
