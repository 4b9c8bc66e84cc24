"""Jobs over the artist link graph `links (src, dst)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecipes.operators import graph, ranking
from sparkrecipes.sources.tables import read_table


def pagerank(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Ten rounds of unnormalised PageRank; nodes without a contribution drop out."""
    return graph.pagerank(read_table(spark, folder, "links"), rounds=rounds)


def pagerank_all_nodes(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """PageRank reported for every node, unranked ones at 0.15."""
    return graph.pagerank(read_table(spark, folder, "links"), rounds=rounds, keep_all_nodes=True)


def top_ranked_artists(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k artists with the highest PageRank; ties by node."""
    ranks = graph.pagerank(read_table(spark, folder, "links"))
    return ranking.top_k(ranks, "rank", k, ties=["node"], rank="position").select(
        F.col("position").cast("int"), "node", "rank"
    )


def link_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out- and in-degree of every node."""
    return graph.link_degrees(read_table(spark, folder, "links"))


LINK_DEGREES_SQL = """
WITH n AS (SELECT src AS node FROM links UNION SELECT dst FROM links),
o AS (SELECT src AS node, count(*) AS c FROM links GROUP BY src),
i AS (SELECT dst AS node, count(*) AS c FROM links GROUP BY dst)
SELECT n.node, coalesce(o.c, 0)::BIGINT AS out_degree, coalesce(i.c, 0)::BIGINT AS in_degree
FROM n LEFT JOIN o USING (node) LEFT JOIN i USING (node)
"""


def _pagerank_sql(rounds: int, all_nodes: bool) -> str:
    steps = ["r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM links)"]
    for i in range(1, rounds + 1):
        steps.append(
            f"r{i} AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.w) AS rank "
            f"FROM w JOIN r{i - 1} r ON w.src = r.node GROUP BY w.dst)"
        )
    head = (
        "WITH m AS (SELECT src, dst, count(*) AS c FROM links GROUP BY src, dst), "
        "o AS (SELECT src, count(*) AS c FROM links GROUP BY src), "
        "w AS (SELECT m.src, m.dst, m.c::DOUBLE / o.c AS w FROM m JOIN o USING (src)), "
    )
    body = head + ", ".join(steps)
    if all_nodes:
        return (
            body + f", nodes AS (SELECT src AS node FROM links UNION SELECT dst FROM links) "
            f"SELECT nodes.node, coalesce(r{rounds}.rank, 0.15) AS rank FROM nodes LEFT JOIN r{rounds} USING (node)"
        )
    return body + f" SELECT node, rank FROM r{rounds}"


# Ten rounds written out as chained common table expressions.
PAGERANK_SQL = _pagerank_sql(10, all_nodes=False)
PAGERANK_ALL_NODES_SQL = _pagerank_sql(10, all_nodes=True)
TOP_RANKED_ARTISTS_SQL = f"""
WITH r AS ({PAGERANK_SQL})
SELECT (row_number() OVER (ORDER BY rank DESC, node))::INTEGER AS position, node, rank
FROM r QUALIFY position <= 100
"""
