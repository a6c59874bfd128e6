"""Reports over user events: what led to a purchase, and how far users get."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.running import fits_window, latest_before, max_before

FUNNEL = ("signup", "view", "click", "purchase")


def purchases_with_last_view(events: DataFrame) -> DataFrame:
    """Every purchase with the same user's latest view before it.

    Of views at the same time the highest ``event_id`` counts.
    """
    purchases = events.where("event_type = 'purchase'").select("event_id", "user_id", "ts", "value")
    views = events.where("event_type = 'view'").select("user_id", "ts", F.col("event_id").alias("view_id"), F.col("ts").alias("view_ts"))
    return latest_before(purchases, views, ["user_id"], "ts")


def funnel_steps(events: DataFrame, steps: Sequence[str] = FUNNEL, hours: int = 24) -> DataFrame:
    """How many of ``steps`` each user took in order, the last at most ``hours`` after the first.

    Each event takes over the latest start among earlier events of the step before it.
    That start leaves the most time for what follows, so one value per event stands for all
    ways to reach it, and no user's events are gathered in one place.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    moves = known.where(F.col("event_type").isin(*steps)).select("user_id", "ts", "event_type").distinct()
    by_key = fits_window(moves, ["user_id"])
    reached = moves.withColumn("start", F.when(F.col("event_type") == steps[0], F.col("ts"))).withColumn(
        "step", F.when(F.col("start").isNotNull(), 1).otherwise(0)
    )
    for number, (before, step) in enumerate(zip(steps, steps[1:]), start=2):
        came = max_before(reached, ["user_id"], "ts", F.when(F.col("event_type") == before, F.col("start")), "_came", by_key)
        # A start that is too old by now can't lead to a later step in time either.
        took = (F.col("event_type") == step) & (F.col("ts") <= F.col("_came") + F.expr(f"interval {hours} hours"))
        reached = came.withColumn("start", F.when(took, F.col("_came")).otherwise(F.col("start"))).withColumn(
            "step", F.when(took, number).otherwise(F.col("step"))
        ).drop("_came")
    best = reached.select("user_id", "step").unionByName(known.select("user_id", F.lit(0).alias("step")))
    return best.groupBy("user_id").agg(F.max("step").alias("steps"))
