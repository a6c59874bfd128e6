"""Forecast monthly sales from the years before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Years of history that count, and those that tell a year's course.
HISTORY, COURSE = 6, 3


def forecast_sales(monthly: DataFrame, year: int) -> DataFrame:
    """Each category's sales in the months of ``year``, beside what was sold.

    ``monthly`` has ``category``, ``month`` (its first day) and ``sales_amount``.  A forecast is
    the category's median month of last year, plus the yearly step of a median category, times
    the usual course of a year.  Medians keep single very large orders from being expected
    again.  Only categories sold within ``HISTORY`` years before ``year`` are forecast; rows of
    the year itself, or later, never change a forecast.
    """
    amount, sold = F.coalesce("sales_amount", F.lit(0)), F.year("month")
    months = [F.coalesce(F.sum(F.when(F.month("month") == m, amount)), F.lit(0)).cast("double") for m in range(1, 13)]
    past = monthly.where((sold >= year - HISTORY) & (sold < year)).groupBy("category", sold.alias("_year")).agg(F.array(*months).alias("_months"))
    ranked = F.array_sort("_months")
    past = past.withColumn("_median", (ranked[5] + ranked[6]) / 2)

    shares = past.where((F.col("_year") >= year - COURSE) & (F.col("_median") > 0)).select(
        F.col("_median"), F.posexplode("_months").alias("_m", "_amount")
    )
    # Twelve rows.
    course = dict(shares.groupBy("_m").agg(F.percentile_approx(F.col("_amount") / F.col("_median"), 0.5)).collect())

    def median_of(back: int) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("_year") == year - back, F.col("_median"))), F.lit(0.0))

    known = past.groupBy("category").agg(median_of(1).alias("_last"), median_of(3).alias("_before"))
    both_sold = known.where("_last > 0 and _before > 0")
    step = both_sold.agg(F.percentile_approx((F.col("_last") - F.col("_before")) / 2 / F.col("_last"), 0.5)).first()[0] or 0.0
    index = F.array(*[F.lit(float(course.get(m, 1.0))) for m in range(12)])
    forecast = known.select("category", "_last", F.posexplode(index).alias("_m", "_index")).select(
        "category", F.make_date(F.lit(year), F.col("_m") + 1, F.lit(1)).alias("month"),
        F.greatest(F.lit(0.0), F.col("_last") * (1 + step) * F.col("_index")).alias("forecast"), F.lit(0).cast("long").alias("actual"),
    )
    actual = monthly.where(sold == year).select("category", "month", F.lit(None).cast("double").alias("forecast"), amount.alias("actual"))
    return forecast.unionByName(actual).groupBy("category", "month").agg(
        F.max("forecast").alias("forecast"), F.sum("actual").cast("long").alias("actual")
    ).where("forecast is not null")
