"""Users who leave: those who closed their account, and those who may not return."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.operators.joins import broadcast_if_bounded
from sparkrecipes.operators.returns import chance_of_return, learn_returns
from sparkrecipes.session import work_folder
from sparkrecipes.sources.interim import stored
from sparkrecipes.sources.tables import read_table, table_path

USER_TABLES = ["plays", "saves", "ratings", "messy_profiles", "taste_maps"]

# 2026-03-24, 00:00 UTC.
CUT_OFF = 1774310400000


def erase_closed_accounts(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Write every table with user data anew without the rows of users who
    aren't in `user_meta`, and return how many rows of each table stay and go.
    Rows without a user belong to nobody and stay.

    The tables go to `output_path`, a new folder (a fresh work folder by
    default), never over the ones read. The report follows them as table
    `erased`, so a folder without it is from a run that stopped midway. Users
    are counted before they meet the accounts: only one row per user and task
    is moved, and the tables themselves only if very many users are gone.
    """
    output = output_path or work_folder(spark, "erase_closed_accounts")
    accounts = read_table(spark, folder, "user_meta").select("user").distinct()
    reports = []
    for name in USER_TABLES:
        table = read_table(spark, folder, name)
        users = table.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
        users = stored(users.join(accounts.withColumn("open", F.lit(True)), "user", "left"), "erase_closed_accounts")
        gone = F.col("user").isNotNull() & F.col("open").isNull()
        closed = broadcast_if_bounded(users.where(gone).select("user"))
        table.join(closed, "user", "left_anti").select(*table.columns).write.parquet(table_path(output, name))
        total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
        reports.append(
            users.agg(total(~gone).alias("kept"), total(gone).alias("removed"), F.count_if(gone).alias("users"))
            .select(F.lit(name).alias("table_name"), "kept", "removed", "users")
        )
    reduce(DataFrame.union, reports).coalesce(1).write.parquet(table_path(output, "erased"))
    return spark.read.parquet(table_path(output, "erased"))


ERASE_CLOSED_ACCOUNTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) FILTER (NOT gone)::BIGINT AS kept, count(*) FILTER (gone)::BIGINT AS removed,
       count(DISTINCT "user") FILTER (gone)::BIGINT AS users
FROM (SELECT t."user", t."user" IS NOT NULL AND m."user" IS NULL AS gone
      FROM {name} t LEFT JOIN (SELECT DISTINCT "user" FROM user_meta) m ON t."user" = m."user")"""
    for name in USER_TABLES
)


def predict_returning_listeners(
    spark: SparkSession, folder: str, cut_off: int = CUT_OFF, model: str | None = None, output_path: str | None = None
) -> DataFrame:
    """For every listener before `cut_off` the chance to come back within the
    next seven days, written as a table and read back. The model is learned
    from the plays before and stored at `model`, a new path, by which
    `chance_of_return` scores later plays."""
    plays = read_table(spark, folder, "plays").select("user", "timestamp").where("timestamp is not null")
    model = model or work_folder(spark, "returning_listeners_model")
    learn_returns(plays, "user", "timestamp", cut_off, model)
    path = output_path or work_folder(spark, "returning_listeners")
    chance_of_return(plays, "user", "timestamp", cut_off, model).write.parquet(path)
    return spark.read.parquet(path)
