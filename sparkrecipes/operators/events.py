"""Sessions and immediate-successor patterns over per-user event logs.

Neither operator orders a whole user in one window: a very active account
may hold a large share of all rows, and one window partition is one task.
Sessions need no ordering of events at all -- events are first reduced by
a partial aggregate to one interval per (user, gap-wide time bucket), and
only those intervals are ordered. Immediate successors are found inside
(user, time slice) windows, with one summary row per slice handing the
first event of the next slice back across the boundary. The answers are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrecipes.functions.time import MS_PER_DAY, time_bucket

HOUR_MS = 3_600_000


def sessionize(
    events: DataFrame,
    user: str = "user",
    ts: str = "timestamp",
    gap_ms: int = HOUR_MS,
) -> DataFrame:
    """One row per session: `user`, `start`, `duration` (last minus first
    time) and `n` (events).

    A new session starts where the gap to the user's previous event is
    `gap_ms` or more; equal times always share a session. Events with a
    NULL time are dropped.

    Two events in the same `gap_ms`-wide time bucket are less than `gap_ms`
    apart, so every bucket lies inside one session. The events are reduced
    to (first, last, count) per (user, bucket) by an aggregate that runs
    partially on every partition before the shuffle -- a hot user costs one
    row per bucket per partition -- and `merge_intervals` then orders each
    user's buckets, at most one per `gap_ms` of the user's active span
    whatever the number of events, and merges neighbours closer than
    `gap_ms`.
    """
    buckets = (
        events.where(F.col(ts).isNotNull())
        .groupBy(F.col(user).alias(user), time_bucket(ts, gap_ms).alias("_b"))
        .agg(F.min(ts).alias("start"), F.max(ts).alias("end"), F.count(F.lit(1)).alias("n"))
        .drop("_b")
    )
    merged = merge_intervals(buckets, user, gap_ms)
    return merged.select(user, "start", (F.col("end") - F.col("start")).alias("duration"), "n")


def merge_intervals(intervals: DataFrame, user: str = "user", gap_ms: int = HOUR_MS) -> DataFrame:
    """Merge per-user activity intervals (`start`, `end`, `n` events) into sessions.

    Intervals are ordered by start; one starts a new session when it begins
    `gap_ms` or more after the latest end seen before it, and is merged
    otherwise. Sessions of a union of event sets are exactly the merge of
    the sessions of each set, which is what lets local or incremental
    sessions be combined in any order.
    """
    before = Window.partitionBy(user).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(user).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    prev_end = F.max("end").over(before)
    return (
        intervals.withColumn("_brk", F.when(prev_end.isNull() | (F.col("start") - prev_end >= gap_ms), 1).otherwise(0))
        .withColumn("_gs", F.sum("_brk").over(upto))
        .groupBy(user, "_gs")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").cast("bigint").alias("n"))
        .drop("_gs")
    )


def session_stats_per_user(sessions: DataFrame, user: str = "user") -> DataFrame:
    """Per user: number of sessions, total duration and mean events per session."""
    return sessions.groupBy(user).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration").alias("total_duration"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_plays"),
    )


# Width of the time slices that are ordered in one task to find successors.
# Most users have few events an hour, so slices are far fewer than events.
SUCCESSOR_SLICE_MS = HOUR_MS


def followed_by(
    first: DataFrame,
    then: DataFrame,
    user: str = "user",
    item: str = "track",
    ts: str = "timestamp",
    within_ms: int = HOUR_MS,
    slice_ms: int = SUCCESSOR_SLICE_MS,
) -> DataFrame:
    """Events of `first` whose immediate successor in the user's merged,
    time-ordered log is an event of `then` on the same item, at most
    `within_ms` later.

    At equal times `first` events sort before `then` events, then items
    ascend. Rows with a NULL time or item are dropped; repeats are kept and
    identical matches all appear. Output: user, item, first_timestamp,
    then_timestamp (named `play_timestamp` and `save_timestamp`).

    The successor is found with `lead` inside each (user, `slice_ms` time
    slice), so one task orders at most one user's events of one slice. The
    successor of a slice's last event is the first event of the user's next
    non-empty slice: each slice is summarised by its first event (a partial
    aggregate), and a `lead` over those summaries -- one row per non-empty
    slice, bounded by the user's active time span rather than by the
    number of events -- hands it back to the slice before. The events are
    moved to their slices once, for both steps.
    """

    def tagged(df: DataFrame, tag: int) -> DataFrame:
        return df.where(F.col(ts).isNotNull() & F.col(item).isNotNull()).select(
            F.col(user).alias("_u"),
            F.col(ts).alias("_t"),
            F.lit(tag).alias("_k"),
            F.col(item).alias("_i"),
        )

    ev = tagged(first, 0).unionByName(tagged(then, 1)).withColumn("_s", time_bucket("_t", slice_ms))
    ev = ev.repartition("_u", "_s")
    key = F.struct("_t", "_k", "_i")
    w = Window.partitionBy("_u", "_s").orderBy("_t", "_k", "_i")
    with_next = ev.withColumn("_nx", F.lead(key).over(w))
    firsts = ev.groupBy("_u", "_s").agg(F.min(key).alias("_fx"))
    next_first = firsts.select(
        "_u", "_s", F.lead("_fx").over(Window.partitionBy("_u").orderBy("_s")).alias("_fx")
    )
    succ = with_next.where(F.col("_k") == 0).join(next_first, ["_u", "_s"], "left").withColumn(
        "_sx", F.coalesce("_nx", "_fx")
    )
    return succ.where(
        (F.col("_sx._k") == 1)
        & (F.col("_sx._i") == F.col("_i"))
        & (F.col("_sx._t") - F.col("_t") <= within_ms)
    ).select(
        F.col("_u").alias(user),
        F.col("_i").alias(item),
        F.col("_t").alias("play_timestamp"),
        F.col("_sx._t").alias("save_timestamp"),
    )


def with_next(
    events: DataFrame, user: str, order: Sequence[str], name: str = "next", slice_ms: int = SUCCESSOR_SLICE_MS,
    distinct: bool = False,
) -> DataFrame:
    """`events` with the user's next event as a struct of the `order` columns,
    the first of which is a time in ms; null after the last event.

    As in `followed_by`, a task orders one user's events of one time slice,
    and the first event of the next slice with events is handed back to it.
    With `distinct` repeated rows count once; they meet in their slice, so
    that removing them moves nothing more.
    """
    key = F.struct(*order)
    sliced = events.withColumn("_slice", time_bucket(order[0], slice_ms))
    sliced = sliced.where(F.col(user).isNotNull() & F.col("_slice").isNotNull()).repartition(user, "_slice")
    if distinct:
        sliced = sliced.distinct()
    ahead = F.lead(key).over(Window.partitionBy(user, "_slice").orderBy(*order))
    firsts = sliced.groupBy(user, "_slice").agg(F.min(key).alias("_first"))
    across = firsts.select(user, "_slice", F.lead("_first").over(Window.partitionBy(user).orderBy("_slice")).alias("_across"))
    return (
        sliced.withColumn("_ahead", ahead)
        .join(across, [user, "_slice"])
        .select(*events.columns, F.coalesce("_ahead", "_across").alias(name))
    )


def latest_before(
    events: DataFrame, earlier: DataFrame, keys: Sequence[str], ts: str, name: str, slice_ms: int = MS_PER_DAY
) -> DataFrame:
    """Every row of `events` that has a time, with the latest time in `earlier`
    that has equal `keys` and isn't later; null if there is none. Repeated
    events stay, and null keys match nothing.

    Times are compared within time slices. What lies before a slice reaches it
    as one row per slice with events, so no task orders all of a key's times.
    Repeated events are counted per partition before and told apart after.
    """
    part = F.spark_partition_id().alias("_part")
    asked = events.where(F.col(ts).isNotNull()).select(*keys, ts, part).groupBy(*keys, ts, "_part")
    asked = asked.agg(F.count(F.lit(1)).alias("_n")).withColumn("_seen", F.lit(None).cast("bigint"))
    known = earlier.dropna(subset=[*keys, ts]).select(*keys, ts).distinct()
    known = known.select(*keys, ts, F.lit(0).alias("_part"), F.lit(0).cast("bigint").alias("_n"), F.col(ts).alias("_seen"))
    both = asked.union(known).withColumn("_slice", time_bucket(ts, slice_ms))
    inside = Window.partitionBy(*keys, "_slice").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = both.groupBy(*keys, "_slice").agg(F.max("_seen").alias("_last"))
    carried = slices.select(*keys, "_slice", F.max("_last").over(before).alias("_carried")).where("_carried is not null")
    return (
        both.withColumn("_inside", F.max("_seen").over(inside))
        .where("_n > 0")
        .join(carried, [*keys, "_slice"], "left")
        .select(*keys, ts, F.coalesce("_inside", "_carried").alias(name), F.explode(F.sequence(F.lit(1), F.col("_n"))))
        .drop("col")
    )


def peak_per_day(intervals: DataFrame, start: str = "start", end: str = "end", slice_ms: int = 60_000) -> DataFrame:
    """Per UTC day (`day`, from 0 for 1970-01-01) the most `intervals` that
    hold the same millisecond (`peak`) and the first such one (`peak_at`).
    Both ends of an interval belong to it, and it counts on every day it
    touches.

    Intervals are cut at midnight, and become a step up at their start and one
    down after their end. Steps are summed up within time slices; each slice
    starts from the sum of the day's slices before it.
    """
    days = F.sequence(time_bucket(start, MS_PER_DAY), time_bucket(end, MS_PER_DAY))
    pieces = intervals.select(start, end, F.explode(days).alias("day"))
    midnight = F.col("day") * MS_PER_DAY
    up = F.struct(F.greatest(F.col(start), midnight).alias("at"), F.lit(1).alias("step"))
    down = F.struct((F.col(end) + 1).alias("at"), F.lit(-1).alias("step"))
    steps = (
        pieces.select("day", F.explode(F.array(up, down)).alias("s"))
        .where(F.col("s.at") < midnight + MS_PER_DAY)
        .groupBy("day", F.col("s.at").alias("at"))
        .agg(F.sum("s.step").alias("step"))
        .withColumn("_slice", time_bucket("at", slice_ms))
    )
    earlier = Window.partitionBy("day").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = steps.groupBy("day", "_slice").agg(F.sum("step").alias("_sum"))
    opening = sums.select("day", "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_open"))
    inside = F.sum("step").over(Window.partitionBy("day", "_slice").orderBy("at"))
    held = steps.withColumn("_inside", inside).join(opening, ["day", "_slice"])
    highest = F.max(F.struct((F.col("_open") + F.col("_inside")).alias("n"), (-F.col("at")).alias("at"))).alias("top")
    return held.groupBy("day").agg(highest).select("day", F.col("top.n").alias("peak"), (-F.col("top.at")).alias("peak_at"))


def conversion_per_item(
    first: DataFrame,
    matches: DataFrame,
    item: str = "track",
    ts: str = "timestamp",
) -> DataFrame:
    """Per item of `first`: its events with a time, those converted (rows of
    `matches`) and the rate converted / events."""
    totals = (
        first.where(F.col(item).isNotNull())
        .groupBy(item)
        .agg(F.count(F.col(ts)).alias("plays"))
    )
    converted = matches.groupBy(item).agg(F.count(F.lit(1)).alias("converted"))
    return totals.join(converted, item, "left").select(
        item,
        "plays",
        F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"),
        F.try_divide(F.coalesce("converted", F.lit(0)).cast("double"), F.col("plays")).alias("rate"),
    )
