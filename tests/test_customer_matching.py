"""Customer matching on made-up customers whose records hold typing errors."""

import random
from datetime import date, timedelta

from strata.plans.customer_matching import match_customers

COLUMNS = "number string, first_name string, last_name string, marital_status string, gender string, create_date date"


def _customers(draw, n):
    """Made-up customers; many share a name, and some fields are missing."""
    names = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(60)]
    return [
        (i, f"CX{10_000 + i:010d}", draw.choice(names), draw.choice([*names, None]), draw.choice(["Single", "Married", None]),
         draw.choice(["Male", "Female"]), date(2020, 1, 1) + timedelta(draw.randrange(900)))
        for i in range(n)
    ]


def _misspelt(draw, row):
    number, first = row[1], row[2]
    at = draw.randrange(2, len(number))
    changed = draw.choice([number, number[:at] + number[at + 1 :], number[:at] + "7" + number[at + 1 :], number[:at] + "7" + number[at:]])
    return (row[0], changed, first[:-1], row[3], row[4], row[5], draw.choice([row[6], None]))


def _match(spark, records, customers, **options):
    found = match_customers(
        spark.createDataFrame(records, f"record_id long, {COLUMNS}"), spark.createDataFrame(customers, f"cst_id long, {COLUMNS}"), **options
    ).collect()
    assert sorted(r.record_id for r in found) == sorted(r[0] for r in records)
    assert all((r.cst_id is None) == (r.score is None) and (r.score is None or 0.5 <= r.score <= 1) for r in found)
    return {r.record_id: r.cst_id for r in found}


def test_misspelt_records_find_their_customers(spark):
    draw = random.Random(4)
    customers = _customers(draw, 1500)
    records = [_misspelt(draw, c) for c in customers]
    strangers = [(5000 + i, f"CX{10_000 + i:010d}", f"zz{i}", f"yy{i}", "Single", "Male", date(1999, 1, 1)) for i in range(50)]
    found = _match(spark, records + strangers + [(9000, None, "abc", None, None, None, None)], customers)
    right = sum(found[c[0]] == c[0] for c in customers)
    wrong = sum(found[c[0]] not in (c[0], None) for c in customers)
    assert right >= 0.95 * len(customers) and wrong <= 0.02 * len(customers)
    assert all(found[s[0]] is None for s in strangers) and found[9000] is None


def test_a_number_that_many_share_needs_a_name(spark):
    draw = random.Random(5)
    customers = [(i, "CX0000000001" if i % 3 == 0 else n, f"{f}{i}", f"{f}{i}", *rest) for i, n, f, _, *rest in _customers(draw, 600)]
    found = _match(spark, customers, customers, common=50)
    assert sum(found[c[0]] == c[0] for c in customers) >= 0.95 * len(customers)


def test_equal_customers_count_as_one_and_tables_may_be_empty(spark):
    row = ("CX0000000001", "Ann", "Lee", "Single", "Female", date(2020, 1, 1))
    others = _customers(random.Random(6), 300)
    found = _match(spark, [(1, *row), (2, *row)], [(900, *row), (800, *row), *others])
    assert found == {1: 800, 2: 800}
    assert _match(spark, [], others) == {}
    assert _match(spark, [(1, *row)], []) == {1: None}
