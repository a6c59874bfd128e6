"""Sales forecasts: shape, independence of later rows, and error against repeating last year."""

from datetime import date

from conftest import data_dir

from strata.plans import reports as R
from strata.plans.forecast import forecast_sales

SCHEMA = "category string, month date, sales_amount long"


def test_steady_growth_goes_on_and_later_rows_change_nothing(spark):
    rows = [(c, date(y, m, 1), size * m * (y - 2018)) for c, size in (("a", 3), (None, 5)) for y in range(2020, 2025) for m in range(1, 13)]
    rows += [("gone", date(2019, 5, 1), 10), ("unknown", date(2019, 6, 1), None), ("new", date(2025, 1, 1), 7), ("old", date(2018, 1, 1), 7), ("a", None, 9)]
    later = [("a", date(2025, 3, 1), 1234), ("a", date(2026, 3, 1), 99)]
    plain, changed = (
        {(r.category, r.month): (r.forecast, r.actual) for r in forecast_sales(spark.createDataFrame(x, SCHEMA), 2025).collect()}
        for x in (rows, rows + later)
    )
    assert {c for c, _ in plain} == {"a", None, "gone", "unknown"} and len(plain) == 4 * 12
    assert abs(plain["a", date(2025, 7, 1)][0] - 3 * 7 * 7) < 1e-6 and abs(plain[None, date(2025, 1, 1)][0] - 5 * 7) < 1e-6
    assert {k: v[0] for k, v in changed.items()} == {k: v[0] for k, v in plain.items()}
    assert changed["a", date(2025, 3, 1)][1] == 1234 and changed["a", date(2025, 4, 1)][1] == 0
    assert plain["gone", date(2025, 5, 1)] == (0.0, 0)


def test_forecast_beats_repeating_last_year(spark):
    folder = data_dir("sf0.01")
    forecast = R.forecast_category_sales(spark, folder).collect()
    year_before = {(r.category, r.month.month): r.actual for r in R.forecast_category_sales(spark, folder, year=2024).collect()}
    assert sum(r.actual for r in forecast) > 0
    ours = sum(abs(r.forecast - r.actual) for r in forecast)
    repeated = sum(abs(year_before.get((r.category, r.month.month), 0) - r.actual) for r in forecast)
    assert ours < repeated
