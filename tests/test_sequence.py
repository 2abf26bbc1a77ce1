"""Bucketed sequence operators equal one window over the whole key, with many sparse buckets."""

import random

import pandas as pd
from pyspark.sql import functions as F

from pitwall.operators import sequence
from pitwall.operators.aggregates import exact_median
from pitwall.operators.sequence import (
    SLICE,
    numbered,
    previous_row,
    previous_value,
    running_max_from_start,
    trailing_mean,
    with_slices,
)
from pitwall.plans import device_jobs
from tests.compare import rows_of_spark


def _frame(spark, seed=5, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice([1, 1, 1, 2, 3])  # key 1 is hot
        t = rng.choice([rng.randint(0, 50), rng.randint(0, 5000)])
        v = None if rng.random() < 0.15 else rng.randint(-100, 100)
        rows.append((key, t, f"u{i:04d}", v))
    return spark.createDataFrame(rows, "k int, t long, u string, v int"), pd.DataFrame(rows, columns=["k", "t", "u", "v"])


def test_trailing_mean_matches_full_window(spark):
    df, pdf = _frame(spark)
    for width in (7, 100, 10_000):
        got = trailing_mean(df, ["k"], ["t", "u"], "v", 4, F.floor(F.col("t") / width), "m")
        got = {r["u"]: r["m"] for r in got.collect()}
        for _, g in pdf.sort_values(["k", "t", "u"]).groupby("k"):
            vals = list(g["v"])
            for i, u in enumerate(g["u"]):
                win = [x for x in vals[max(0, i - 3): i + 1] if not pd.isna(x)]
                want = sum(win) / len(win) if win else None
                assert (got[u] is None and want is None) or abs(got[u] - want) < 1e-9, (width, u)


def test_previous_row_and_running_max(spark):
    df, pdf = _frame(spark, seed=9)
    for width in (3, 1000):
        b = F.floor(F.col("t") / width)
        prev = {r["u"]: r["prev_v"] for r in previous_row(df, ["k"], ["t", "u"], ["v"], b).collect()}
        run = {r["u"]: r["mx"] for r in running_max_from_start(df, ["k"], ["t", "u"], F.col("v"), b, "mx").collect()}
        for _, g in pdf.sort_values(["k", "t", "u"]).groupby("k"):
            last, best = None, None
            for u, v in zip(g["u"], g["v"]):
                assert prev[u] == (None if last is None or pd.isna(last) else last)
                if not pd.isna(v):
                    best = v if best is None else max(best, v)
                assert run[u] == best
                last = v


def test_previous_value_and_median(spark):
    df, pdf = _frame(spark, seed=13)
    d = df.select("k", "t").distinct()
    got = {(r["k"], r["t"]): r["prev"] for r in previous_value(d, ["k"], "t", F.floor(F.col("t") / 17)).collect()}
    for k, g in pdf.groupby("k"):
        ts = sorted(set(g["t"]))
        for a, b in zip([None] + ts, ts):
            assert got[(k, b)] == a
    med = {r["k"]: (r["n"], r["median"]) for r in exact_median(df, ["k"], "t", coarse=64).collect()}
    for k, g in pdf.groupby("k"):
        assert med[k] == (len(g), float(g["t"].median()))


def test_slices_hold_few_rows_whatever_the_clocks_say(spark):
    # A steady device, a burst within a hundredth of its range and one stamp far in the past.
    times = [-10**9, *range(0, 1_000_000, 100), *range(500_000, 510_000)]
    rows = [(1, t) for t in times] + [(2, t) for t in range(0, 100_000, 1000)]
    sliced = with_slices(spark.createDataFrame(rows, "k int, t long"), "k", "t", target_rows=1000)
    parts = sliced.groupBy("k", SLICE).agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"))
    found = sorted((r["k"], r[SLICE], r["n"], r["lo"], r["hi"]) for r in parts.collect())
    assert sum(n for _, _, n, _, _ in found) == len(rows)
    assert max(n for _, _, n, _, _ in found) <= 1100
    assert len([k for k, *_ in found if k == 2]) == 1
    for (k, _, _, _, hi), (next_k, _, _, lo, _) in zip(found, found[1:], strict=False):
        assert k != next_k or hi < lo


def test_slices_of_the_busiest_key_stay_small(spark, monkeypatch):
    monkeypatch.setattr(sequence, "QUANTILES", 4)
    rows = spark.range(20_000).select(F.lit(1).alias("k"), F.col("id").alias("t"))
    sizes = [r["count"] for r in with_slices(rows, "k", "t", target_rows=500).groupBy(SLICE).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 600


def test_device_reports_are_the_same_for_any_slice_size(spark, sf001, monkeypatch):
    reports = [device_jobs.device_sessions, device_jobs.gear_shift_events, device_jobs.rpm_moving_average,
               device_jobs.reading_interval_gaps]
    whole = [rows_of_spark(report(spark, sf001)) for report in reports]
    monkeypatch.setattr(device_jobs, "ROWS_PER_BUCKET", 20)
    assert [rows_of_spark(report(spark, sf001)) for report in reports] == whole


def _exchanges(df) -> int:
    """How often the rows themselves are shuffled; tables joined to them are on the other side of the plan."""
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if "AdaptiveSparkPlan" in plan.getClass().getName() else plan
    found = 0
    while plan.children().size():
        found += plan.nodeName() == "Exchange"
        plan = plan.children().head()
    return found


def test_rows_stay_where_they_are_to_be_cut_and_move_once_to_be_numbered(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k")  # null for a third of the rows
    rows = spark.range(3000).select(key, F.col("id").alias("t"))
    for target, most in ((200, 300), (5000, 1000)):
        sliced = with_slices(rows, "k", "t", target)
        assert _exchanges(sliced) == 0
        assert _exchanges(numbered(rows.where("k is not null"), "k", ["t"], "n", target)) == 1
        sizes = {(r["k"], r[SLICE]): r["count"] for r in sliced.groupBy("k", SLICE).count().collect()}
        assert sizes.pop((None, 0)) == 1000 and sum(sizes.values()) == 2000 and max(sizes.values()) <= most
