"""Jobs over `ratings (user, item, score)`: counts, sums, means, statistics,
arg-max and arg-min rows, top-k and per-item median bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.functions.numeric import usable
from sparkrecipes.operators import aggregates, ranking, sketches
from sparkrecipes.sources.tables import read_table


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ratings, repeats and unusable scores included."""
    return aggregates.count_rows(_ratings(spark, folder))


COUNT_ROWS_SQL = "SELECT count(*)::BIGINT AS n FROM ratings"


def count_where(spark: SparkSession, folder: str, user: str = "Smith") -> DataFrame:
    """Number of ratings by one user name, matched exactly."""
    return aggregates.count_where(_ratings(spark, folder), F.col("user") == F.lit(user))


COUNT_WHERE_SQL = "SELECT count(*)::BIGINT AS n FROM ratings WHERE \"user\" = 'Smith'"


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct rated items."""
    return aggregates.count_distinct(_ratings(spark, folder), "item")


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT item)::BIGINT AS n FROM ratings"


def count_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rated items estimated by a 2^12-register HyperLogLog sketch."""
    return aggregates.count_distinct_approx(_ratings(spark, folder), "item", lg_k=12)


def total_and_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Total ratings and distinct items, in one scan."""
    return aggregates.total_and_distinct(_ratings(spark, folder), "item")


TOTAL_AND_DISTINCT_SQL = (
    "SELECT count(*)::BIGINT AS total, count(DISTINCT item)::BIGINT AS \"distinct\" FROM ratings"
)


def total_and_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total ratings with a sketch estimate of distinct items, in one scan."""
    return aggregates.total_and_distinct(_ratings(spark, folder), "item", approx=True)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct rated items."""
    return _ratings(spark, folder).select("item").distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT item FROM ratings"


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of usable scores per item."""
    return aggregates.sum_by_key(_ratings(spark, folder), "item", "score", "total")


SUM_BY_KEY_SQL = """
SELECT item, sum(score) FILTER (WHERE score IS NOT NULL AND NOT isnan(score)) AS total
FROM ratings GROUP BY item
"""


def mean_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mean usable score per user."""
    return aggregates.mean_by_key(_ratings(spark, folder), "user", "score", "mean")


MEAN_BY_KEY_SQL = """
SELECT "user", avg(score) FILTER (WHERE score IS NOT NULL AND NOT isnan(score)) AS mean
FROM ratings GROUP BY "user"
"""


def mean_score_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Mean usable score per item."""
    return aggregates.mean_by_key(_ratings(spark, folder), "item", "score", "mean")


MEAN_SCORE_PER_ITEM_SQL = """
SELECT item, avg(score) FILTER (WHERE score IS NOT NULL AND NOT isnan(score)) AS mean
FROM ratings GROUP BY item
"""


def column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Max, min, sum, count, mean and population stddev of usable scores."""
    return aggregates.column_stats(_ratings(spark, folder), "score")


COLUMN_STATS_SQL = """
WITH u AS (SELECT score FROM ratings WHERE score IS NOT NULL AND NOT isnan(score))
SELECT max(score) AS max, min(score) AS min, sum(score) AS sum, count(score)::BIGINT AS count,
       avg(score) AS mean, stddev_pop(score) AS stddev
FROM u
"""


def max_row_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's highest-scored rating; ties go to the smallest item."""
    return ranking.extreme_row_by_key(_ratings(spark, folder), "user", "score", ties=["item"], highest=True)


MAX_ROW_BY_KEY_SQL = """
SELECT "user", item, score FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item) AS r
  FROM ratings WHERE score IS NOT NULL AND NOT isnan(score)
) WHERE r = 1
"""


def min_row_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's lowest-scored rating; ties go to the smallest item."""
    return ranking.extreme_row_by_key(_ratings(spark, folder), "user", "score", ties=["item"], highest=False)


MIN_ROW_BY_KEY_SQL = """
SELECT "user", item, score FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY score ASC, item) AS r
  FROM ratings WHERE score IS NOT NULL AND NOT isnan(score)
) WHERE r = 1
"""


def top_keys_by_sum(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k items with the largest summed score, ranked."""
    sums = aggregates.sum_by_key(_ratings(spark, folder), "item", "score", "total")
    return ranking.top_k(sums, "total", k, ties=["item"]).select(
        F.col("rank").cast("int"), "item", "total"
    )


TOP_KEYS_BY_SUM_SQL = """
WITH s AS (
  SELECT item, sum(score) AS total FROM ratings
  WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY item
)
SELECT (row_number() OVER (ORDER BY total DESC, item))::INTEGER AS rank, item, total
FROM s QUALIFY rank <= 100
"""


def top_k_per_key(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Each user's k highest-scored ratings, ranked; no summing."""
    return ranking.top_k_per_key(_ratings(spark, folder), "user", "score", k, ties=["item"]).select(
        "user", F.col("rank").cast("int"), "item", "score"
    )


TOP_K_PER_KEY_SQL = """
SELECT "user", rank, item, score FROM (
  SELECT "user", item, score,
         (row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item))::INTEGER AS rank
  FROM ratings WHERE score IS NOT NULL AND NOT isnan(score)
) WHERE rank <= 100
"""


def score_median_bounds_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, bounds on the median of its usable scores: the two middle ones."""
    r = _ratings(spark, folder).where(usable("score"))
    return sketches.median_bounds_by_key(r, "item", "score")
