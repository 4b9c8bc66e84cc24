"""How likely are users to come back? Learned from who came back before."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecipes.functions.time import MS_PER_DAY

HABITS = ["pace", "recent_pace", "days_away"]


def habits(events: DataFrame, user: str, ts: str, until: int, recent_ms: int = 7 * MS_PER_DAY) -> DataFrame:
    """One row per user with an event before `until`: the logarithm of events
    a day over all the history there is (`pace`) and over its last days
    (`recent_pace`), and that of days since the last event (`days_away`)."""
    past = events.where(F.col(ts) < until)
    start = past.agg(F.min(ts)).first()[0]
    days = max(until - (start or 0), 1) / MS_PER_DAY
    recent = F.count(F.when(F.col(ts) >= until - recent_ms, 1)) * MS_PER_DAY / recent_ms
    return past.groupBy(user).agg(
        F.log(F.count(F.lit(1)) / days).alias("pace"),
        F.log1p(recent).alias("recent_pace"),
        F.log1p((until - F.max(ts)) / MS_PER_DAY).alias("days_away"),
    )


def learn_returns(
    events: DataFrame, user: str, ts: str, until: int, path: str, ahead_ms: int = 7 * MS_PER_DAY
) -> None:
    """Learn from the events before `until` which users return within `ahead_ms`
    and store the model at `path`, a new one. The habits up to `ahead_ms`
    before `until` explain who came in the time since, so nothing later counts.
    """
    asked = until - ahead_ms
    later = events.where((F.col(ts) >= asked) & (F.col(ts) < until)).select(user).distinct()
    known = habits(events, user, ts, asked).join(later.withColumn("returned", F.lit(1.0)), user, "left")
    known = known.fillna(0.0, ["returned"])
    if known.isEmpty():
        raise ValueError("the history is too short to learn who returns")
    steps = [VectorAssembler(inputCols=HABITS, outputCol="habits"), LogisticRegression(featuresCol="habits", labelCol="returned")]
    Pipeline(stages=steps).fit(known).save(path)


def chance_of_return(events: DataFrame, user: str, ts: str, until: int, path: str, name: str = "chance") -> DataFrame:
    """`user` and the chance (0 to 1) of a return after `until`, by the model
    at `path`, for every user with an event before `until`."""
    scored = PipelineModel.load(path).transform(habits(events, user, ts, until))
    return scored.select(user, vector_to_array("probability")[1].alias(name))
