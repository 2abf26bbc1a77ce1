"""Per-group aggregates that stay exact and bounded when one group is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_row(df: DataFrame, key: str, time_us: Column, tie: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the greatest ``time_us``, ties to the smallest ``tie`` value.

    A single ``min`` over a struct whose first field is the negated time, so the
    aggregation has a map-side partial step and a hot key is reduced before the shuffle.
    """
    rest = [c for c in cols if c not in (key, tie)]
    ordered = F.struct((-time_us).alias("_o"), F.col(tie).alias(tie), *[F.col(c) for c in rest])
    picked = df.groupBy(key).agg(F.min(ordered).alias("_r"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_r.`{c}`").alias(c) for c in cols])


def exact_median(df: DataFrame, keys: list[str], value: str, coarse: int = 1_000_000) -> DataFrame:
    """Exact median of a long ``value`` per group (mean of the two middle values for an even count).

    Two passes of counting instead of sorting a whole group in one task: first a
    histogram of coarse bins (``value div coarse``) locates the bins holding the
    middle ranks; then only those bins are counted per distinct value.  Both passes
    are partial aggregations, and the windows run over per-bin and per-value counts,
    never over the raw rows of a group.  Returns ``keys, n, median``.
    """
    d = df.select(*keys, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    bins = d.groupBy(*keys, F.floor(F.col("_v") / coarse).alias("_bin")).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = bins.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys))
    )
    bins = bins.withColumn("_r1", F.floor((F.col("_n") + 1) / 2)).withColumn("_r2", F.floor(F.col("_n") / 2) + 1)
    before = F.col("_cum") - F.col("_c")

    def holds(r: str) -> Column:
        return (before < F.col(r)) & (F.col(r) <= F.col("_cum"))

    target = bins.where(holds("_r1") | holds("_r2")).select(
        *keys, "_bin", before.alias("_before"), "_n", "_r1", "_r2"
    )
    fine = d.withColumn("_bin", F.floor(F.col("_v") / coarse)).join(
        target.select(*keys, "_bin"), on=[*keys, "_bin"], how="left_semi"
    )
    counts = fine.groupBy(*keys, "_bin", "_v").agg(F.count("*").alias("_c")).join(target, on=[*keys, "_bin"])
    vw = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.col("_before") + F.sum("_c").over(vw))
    counts = counts.withColumn("_lo", F.col("_cum") - F.col("_c"))

    def at(r: str) -> Column:
        return F.min(F.when((F.col("_lo") < F.col(r)) & (F.col(r) <= F.col("_cum")), F.col("_v")))

    picked = counts.groupBy(*keys).agg(F.first("_n").alias("n"), at("_r1").alias("_v1"), at("_r2").alias("_v2"))
    return picked.select(*keys, "n", ((F.col("_v1") + F.col("_v2")) / 2.0).alias("median"))
