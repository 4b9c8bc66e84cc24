"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecipes.llm.common import stored_narrow


def connected_groups(links: DataFrame) -> DataFrame:
    """`row, group` for every row in `links (a, b)`: the lowest row number
    that links lead to.

    Each round gives a row the lowest group among its neighbours and then
    follows that group to its own group, so even long chains need few
    rounds. Rounds are stored, which keeps lineage short.
    """
    rows = 2 * links.count()
    both = stored_narrow(
        links.select(F.col("a").alias("row"), F.col("b").alias("near"))
        .union(links.select(F.col("b").alias("row"), F.col("a").alias("near")))
        .distinct(),
        "groups",
        rows,
    )
    groups = stored_narrow(both.groupBy("row").agg(F.least("row", F.min("near")).alias("group")), "groups", rows)
    while True:
        near = groups.select(F.col("row").alias("near"), F.col("group").alias("g"))
        lowest = both.join(near, "near").groupBy("row").agg(F.min("g").alias("g"))
        reached = groups.join(lowest, "row").select("row", "group", F.least("group", "g").alias("lower"))
        of_group = groups.select(F.col("row").alias("lower"), F.col("group").alias("lowest"))
        step = stored_narrow(
            reached.join(of_group, "lower").select(
                "row", F.least("lower", "lowest").alias("group"), (F.least("lower", "lowest") != F.col("group")).alias("moved")
            ),
            "groups",
            rows,
        )
        groups = step.select("row", "group")
        if step.where("moved").isEmpty():
            return groups
