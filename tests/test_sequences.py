"""Running values, as-of joins and overlapping ranges against plain loops, with one key holding most rows."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from strata.operators.intervals import overlapping_pairs
from strata.operators.running import latest_before

START = datetime(2024, 3, 31, 1, 30)  # near a change to summer time, which mustn't matter


def _rows(seed, n, kinds=3):
    """Made-up (id, user, time) rows, many at the same time; one user has two thirds of them."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        user = draw.choice([7, 7, 7, 7, 1, None, draw.randrange(50)])
        ts = draw.choice([None, *[START + timedelta(minutes=draw.randrange(200), microseconds=draw.randrange(2)) for _ in range(9)]])
        rows.append((i, user, ts))
    return rows


@pytest.mark.parametrize("by_key", [True, False, None])
def test_latest_before_equals_a_plain_search(spark, by_key):
    left, right = _rows(1, 700), _rows(2, 500)
    asked = spark.createDataFrame(left, "id long, user long, ts timestamp_ntz")
    seen = spark.createDataFrame([(*r, r[2]) for r in right], "seen long, user long, ts timestamp_ntz, seen_at timestamp_ntz")
    found = latest_before(asked, seen, ["user"], "ts", by_key)
    assert found.columns == ["id", "user", "ts", "seen", "seen_at"]

    def last(user, ts):
        if user is None or ts is None:
            return None, None
        earlier = [(t, i) for i, u, t in right if u == user and t is not None and t < ts]
        return max(earlier)[::-1] if earlier else (None, None)

    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(((i, u, t, *last(u, t)) for i, u, t in left), key=str)


def test_nothing_to_look_up(spark):
    asked = spark.createDataFrame([(1, 2, START)], "id long, user long, ts timestamp_ntz")
    none = spark.createDataFrame([], "seen long, user long, ts timestamp_ntz")
    assert [tuple(r) for r in latest_before(asked, none, ["user"], "ts").collect()] == [(1, 2, START, None)]
    assert latest_before(asked.limit(0), none, ["user"], "ts", by_key=False).count() == 0


@pytest.mark.parametrize("unit_days", [1, 16])
def test_overlaps_equal_all_pairs_compared(spark, unit_days):
    draw = random.Random(3)
    rows = []
    for i in range(260):
        first = draw.choice([None, *[date(1999, 12, 20) + timedelta(days=draw.randrange(900))] * 9])
        last = first and draw.choice([None, first + timedelta(days=draw.randrange(-3, 60)), first])
        rows.append((i, draw.choice(["hot", "hot", "a", "b", None]), first, last))
    found = overlapping_pairs(spark.createDataFrame(rows, "id long, k string, first date, last date"), "k", "id", "first", "last", unit_days)
    valid = [r for r in rows if r[1] and r[2] and (r[3] is None or r[3] >= r[2])]
    expected = []
    for a, b in combinations(valid, 2):
        start, end = max(a[2], b[2]), min(a[3] or date.max, b[3] or date.max)
        if a[1] == b[1] and start <= end:
            expected.append((a[1], a[0], b[0], start, None if end == date.max else end))
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_overlaps_of_nothing(spark):
    assert overlapping_pairs(spark.createDataFrame([], "id long, k string, first date, last date"), "k", "id", "first", "last").count() == 0


@pytest.mark.parametrize("most", [1_000_000, 20])
def test_funnel_takes_steps_in_order_and_in_time(spark, monkeypatch, most):
    from strata.operators import running
    from strata.plans.event_reports import funnel_steps

    monkeypatch.setattr(running, "MAX_GROUP_ROWS", most)
    draw = random.Random(5)
    steps = ["signup", "view", "click", "purchase"]
    rows = [(draw.choice([1, 1, 2, 3, 4, 5, 6, 7, 8, 9]), START + timedelta(hours=draw.randrange(90)), draw.choice([*steps, "error", None]))
            for _ in range(110)]

    def furthest(user):
        times = [sorted(t for u, t, kind in rows if u == user and kind == step) for step in steps]
        best = 0
        for start in times[0]:
            now, reached = start, 1
            for later in times[1:]:
                now = min((t for t in later if t > now), default=None)
                if now is None or now > start + timedelta(hours=24):
                    break
                reached += 1
            best = max(best, reached)
        return best

    frame = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string")
    assert {r.user_id: r.steps for r in funnel_steps(frame).collect()} == {u: furthest(u) for u in {r[0] for r in rows}}
