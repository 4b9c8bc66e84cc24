"""Approximate distinct counts and quantile bounds, and the exact median.

The sketches are Spark's mergeable aggregate buffers (DataSketches HLL and
Greenwald-Khanna quantile summaries), so they aggregate partially on every
partition and never hold raw rows of a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecipes.operators.aggregates import estimate_distinct


def distinct_by_key(df: DataFrame, key: str | Sequence[str], col: str, name: str) -> DataFrame:
    """Exact distinct non-null values of `col` per key.

    Spark de-duplicates (key, value) pairs partially before shuffling them
    by the pair, so a hot key is spread over many tasks.
    """
    return df.groupBy(key).agg(F.count_distinct(F.col(col)).alias(name))


def approx_distinct_by_key(
    df: DataFrame, key: str | Sequence[str], col: str, name: str, lg_k: int = 12
) -> DataFrame:
    """HyperLogLog estimate of the distinct non-null values of `col` per key.

    Small groups are counted exactly by the sketch's sparse mode.
    """
    return df.groupBy(key).agg(estimate_distinct(F.hll_sketch_agg(F.col(col), lg_k)).alias(name))


def distinct_sketches_by_key(
    df: DataFrame, key: str | Sequence[str], col: str, name: str = "sketch", lg_k: int = 12
) -> DataFrame:
    """Serialised HLL sketch of `col` per key, for storing and merging later
    with `merge_distinct_sketches`."""
    return df.groupBy(key).agg(F.hll_sketch_agg(F.col(col), lg_k).alias(name))


def merge_distinct_sketches(
    df: DataFrame, key: str | Sequence[str], sketch: str, name: str, lg_k: int = 12
) -> DataFrame:
    """Union stored HLL sketches per key and estimate the distinct count."""
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_union_agg(F.col(sketch), True)).alias(name)
    )


def median_bounds(df: DataFrame, value: str, share: float = 0.01, buckets: int = 4096) -> DataFrame:
    """One row (lower, upper) bracketing the median of the non-null, finite
    values, with at most `share` of them strictly in between.

    Values are counted in equally wide buckets, and the bucket in the middle
    is cut up again while it holds too many. Counts don't depend on the order
    of rows, so neither do the bounds. Each round returns one row.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    n, lower, upper = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    below, inside = 0, n
    while inside > share * n and lower < upper:
        place = F.floor((F.col("v") - lower) / (upper - lower) * buckets)
        counts = (
            values.where(F.col("v").between(lower, upper))
            .groupBy(F.least(place, F.lit(buckets - 1)).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        )
        end = F.sum("n").over(Window.orderBy("bucket")) + below
        ranked = counts.select("*", end.alias("end"), (end - F.col("n")).alias("start"))
        holds = lambda k: (F.col("start") <= k) & (F.col("end") > k)
        found = ranked.where(holds((n - 1) // 2) | holds(n // 2)).orderBy("bucket").collect()
        if len(found) == 2:
            # The two middle values are the last and the first of their buckets.
            lower, upper = found[0]["high"], found[1]["low"]
            break
        lower, upper, inside, below = found[0]["low"], found[0]["high"], found[0]["n"], found[0]["start"]
    return df.sparkSession.createDataFrame([(lower, upper)], "lower double, upper double")


def median_bounds_by_key(df: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """Per key, its two middle values (lower, upper), which bracket every
    median. Rows whose value is NULL must be removed by the caller (NaN too,
    for doubles).

    Equal values of a key are counted before they are ranked, so a task
    orders a key's distinct values and not its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ends = counts.withColumn("_end", F.sum("_n").over(Window.partitionBy(*keys).orderBy("_v")))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_all"))
    same = [ends[k].eqNullSafe(totals[k]) for k in keys]
    return (
        ends.join(totals, same)
        .groupBy(*[ends[k] for k in keys])
        .agg(
            F.min(F.when(F.col("_end") > F.floor((F.col("_all") - 1) / 2), F.col("_v"))).alias("lower"),
            F.min(F.when(F.col("_end") > F.floor(F.col("_all") / 2), F.col("_v"))).alias("upper"),
        )
    )


def exact_median(
    df: DataFrame, value: str, accuracy: int = 10_000, max_candidates: int = 2_000_000
) -> DataFrame:
    """One row (`median`) holding the exact median of the non-null values.

    Spark's exact `percentile` keeps every distinct value in one aggregation
    buffer, which cannot scale. Instead, quantile sketches narrow the value
    range that must hold the middle ranks; each narrowing is verified by an
    exact count of the values below and inside the range, and repeated until
    at most `max_candidates` values remain. Those are ranked with one
    window, whose size is therefore bounded. Each round runs two small jobs
    that return a few numbers to the driver.
    """
    v = F.col(value)
    values = df.where(v.isNotNull()).select(v.cast("double").alias("v"))
    n = values.count()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(None,)], "median double")
    k1, k2 = (n - 1) // 2, n // 2
    lo_val = hi_val = None
    below = 0
    cand = values
    count = n
    margin = 2.0 / accuracy
    while count > max_candidates:
        f1 = max(0.0, (k1 - below) / count - margin)
        f2 = min(1.0, (k2 - below) / count + margin)
        q = cand.agg(F.percentile_approx("v", [f1, f2], accuracy).alias("q")).first()["q"]
        new_lo, new_hi = float(q[0]), float(q[1])
        stats = cand.agg(
            F.count_if(F.col("v") < new_lo).alias("below"),
            F.count_if(F.col("v").between(new_lo, new_hi)).alias("inside"),
        ).first()
        new_below, inside = below + stats["below"], stats["inside"]
        if not (new_below <= k1 and new_below + inside > k2) or inside >= count:
            # The sketch's promise did not hold or nothing was gained:
            # widen the margin and try again.
            margin *= 4
            if margin >= 0.5:
                break
            continue
        lo_val, hi_val, below, count = new_lo, new_hi, new_below, inside
        cand = values.where(F.col("v").between(lo_val, hi_val))
    counts = cand.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    # A single ordered window over at most `max_candidates` distinct values.
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("end", F.lit(below) + F.sum("c").over(w)).withColumn(
        "start", F.col("end") - F.col("c")
    )

    def at(k: int) -> Column:
        return F.max(F.when((F.col("start") <= k) & (F.lit(k) < F.col("end")), F.col("v")))

    return ranked.agg(((at(k1) + at(k2)) / 2.0).alias("median"))
