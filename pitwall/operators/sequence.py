"""Order-dependent operators (previous row, trailing windows, running values) that stay
bounded when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  Here
rows are windowed per ``(key, bucket)``, where the bucket is a slice of the ordering
value: a range of offsets, or a range that holds a bounded number of the key's rows
(:func:`with_slices`).  What a bucket
needs from earlier buckets (the last row, the last few rows, a running value) is
taken from a per-bucket summary, which holds one or a few rows per bucket and is
small next to the data.  Results are exact: the same as one window over the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
SLICE = "_slice"
# Quantiles taken of a busy key's rows at least; the busiest key gets several for each of its slices.
QUANTILES = 1024
QUANTILES_PER_SLICE = 4


def with_slices(df: DataFrame, key: str, order: str, target_rows: int = 2_000_000) -> DataFrame:
    """Add ``_slice``, which cuts each key's rows along ``order`` into parts of about ``target_rows``.

    Only keys with more rows than that are cut, at quantiles of their own rows, so neither
    outliers nor bursts of any key change how many rows a slice holds.  Rows with equal
    ``order`` share a slice.  The cut points number about one per ``target_rows`` rows of ``df``,
    so they are sent to every task, and the rows stay where they are.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    largest = counts.agg(F.max("_n")).first()[0] or 0
    if largest <= target_rows:
        return df.withColumn(SLICE, F.lit(0))
    quantiles = max(QUANTILES, QUANTILES_PER_SLICE * -(-largest // target_rows))
    shares = [i / quantiles for i in range(1, quantiles)]
    busy = F.broadcast(counts.where(F.col("_n") > target_rows))
    cuts = df.select(key, order).join(busy, key).groupBy(key, "_n").agg(
        F.percentile_approx(order, shares, 10 * quantiles).alias("_q")
    )
    step = F.greatest(F.lit(1), F.floor(F.lit(quantiles * target_rows) / F.col("_n")))
    cuts = cuts.select(key, F.filter("_q", lambda _, i: (i + 1) % step == 0).alias("_cuts"))
    below = F.size(F.filter("_cuts", lambda cut: cut < F.col(order)))
    return df.join(F.broadcast(cuts), key, "left").withColumn(
        SLICE, F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(below)
    ).drop("_cuts")


def numbered(df: DataFrame, key: str, order: list[str], out: str, target_rows: int = 2_000_000) -> DataFrame:
    """Add ``out``, which counts each key's rows from 0 without gaps along ``order``.

    The first column of ``order`` must be numeric.  ``df`` is read several times, so it should be stored.
    """
    sliced = with_slices(df, key, order[0], target_rows)
    earlier = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy(key, SLICE).agg(F.count("*").alias("_n")).select(key, SLICE, F.sum("_n").over(earlier).alias("_before"))
    # Only later slices have rows before them, and there are as few of those as cut points.
    before = F.broadcast(before.where(F.col(SLICE) > 0))
    place = F.row_number().over(Window.partitionBy(key, SLICE).orderBy(*order))
    return sliced.withColumn("_at", place).join(before, [key, SLICE], "left").withColumn(
        out, F.coalesce("_before", F.lit(0)) + F.col("_at") - 1
    ).drop(SLICE, "_at", "_before")


def previous_value(df: DataFrame, keys: list[str], order: str, bucket: Column, out: str = "prev") -> DataFrame:
    """Add the previous value of a numeric ``order`` column within each key (null for the first).

    Rows are expected to be distinct in (keys, order), and ``bucket`` to be non-decreasing in ``order``.
    """
    b = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    local = b.withColumn("_lag", F.lag(order).over(w))
    edges = b.groupBy(*keys, BUCKET).agg(F.max(order).alias("_bmax"))
    edges = edges.withColumn("_carry", F.lag("_bmax").over(Window.partitionBy(*keys).orderBy(BUCKET)))
    joined = local.join(edges.select(*keys, BUCKET, "_carry"), on=[*keys, BUCKET], how="inner")
    return joined.withColumn(out, F.coalesce("_lag", "_carry")).drop("_lag", "_carry", BUCKET)


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the values of the previous row in (keys, order).

    ``order`` must give a total order within a key (end it with a unique column) and
    ``bucket`` must be non-decreasing in that order.
    """
    b = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    local = b.withColumn("_rn", F.row_number().over(w))
    for v in values:
        local = local.withColumn("_lag_" + v, F.lag(v).over(w))
    last_row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                        *[F.col(v).alias("_v_" + v) for v in values])
    last = b.groupBy(*keys, BUCKET).agg(F.max(last_row).alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)))
    joined = local.join(carried.select(*keys, BUCKET, "_carry"), on=[*keys, BUCKET], how="inner")
    for v in values:
        joined = joined.withColumn(
            prefix + v, F.when(F.col("_rn") == 1, F.col("_carry").getField("_v_" + v)).otherwise(F.col("_lag_" + v))
        )
    return joined.drop("_rn", "_carry", BUCKET, *["_lag_" + v for v in values])


def running_max_from_start(
    df: DataFrame, keys: list[str], order: list[str], value: Column, bucket: Column, out: str
) -> DataFrame:
    """Add the running maximum of ``value`` over each key's rows up to and including the current one."""
    b = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn("_local", F.max("_v").over(w))
    per_bucket = b.groupBy(*keys, BUCKET).agg(F.max("_v").alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_carry", F.max("_bmax").over(before))
    joined = local.join(per_bucket.select(*keys, BUCKET, "_carry"), on=[*keys, BUCKET], how="inner")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_v", "_local", "_carry", BUCKET)


def trailing_mean(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    rows: int,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add the mean of the non-null ``value`` over each row and up to ``rows - 1`` rows before it.

    Each bucket is windowed together with a halo: the last ``rows - 1`` rows of the
    key before the bucket, which may come from several earlier (sparse) buckets.
    Every row of the key can only be in the halo of the next ``rows - 1`` buckets,
    so the halo adds at most ``(rows - 1)^2`` rows per bucket.
    """
    back = rows - 1
    b = df.withColumn(BUCKET, bucket)
    order_desc = [F.col(c).desc() for c in order]
    tail_rank = F.row_number().over(Window.partitionBy(*keys, BUCKET).orderBy(*order_desc))
    tails = b.withColumn("_tr", tail_rank).where(F.col("_tr") <= back).select(*keys, BUCKET, *order, value)

    # Dense index of the key's non-empty buckets, and the running count of tail rows.
    per_bucket = tails.groupBy(*keys, BUCKET).agg(F.count("*").alias("_n"))
    kw = Window.partitionBy(*keys).orderBy(BUCKET)
    per_bucket = per_bucket.withColumn("_k", F.row_number().over(kw)).withColumn(
        "_upto", F.sum("_n").over(kw.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # Global position of each tail row among the key's tail rows.
    tails = tails.join(per_bucket.select(*keys, BUCKET, "_k", "_upto", "_n"), on=[*keys, BUCKET])
    tails = tails.withColumn(
        "_pos",
        F.col("_upto") - F.col("_n") + F.row_number().over(Window.partitionBy(*keys, BUCKET).orderBy(*order)),
    )
    # Candidate target buckets: the next `back` buckets of the key.
    cand = tails.withColumn("_j", F.explode(F.sequence(F.col("_k") + 1, F.col("_k") + back)))
    target = per_bucket.select(
        *keys, F.col(BUCKET).alias("_tb"), F.col("_k").alias("_j"), F.lag("_upto").over(kw).alias("_prev_upto")
    )
    halo = cand.join(target, on=[*keys, "_j"]).where(F.col("_pos") > F.col("_prev_upto") - back)
    halo_rows = halo.select(*keys, F.col("_tb").alias(BUCKET), *order, value, F.lit(True).alias("_halo"))

    main = b.select(*keys, BUCKET, *order, value, F.lit(False).alias("_halo"))
    allrows = main.unionByName(halo_rows)
    fw = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(-back, Window.currentRow)
    scored = allrows.withColumn(out, F.avg(value).over(fw)).where(~F.col("_halo"))
    extra = [c for c in df.columns if c not in set(keys) | set(order) | {value, SLICE}]
    if extra:
        scored = scored.join(b.select(*keys, *order, *extra), on=[*keys, *order])
    return scored.drop(BUCKET, "_halo")
