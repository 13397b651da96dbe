"""Connected components of links between nodes of any type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.sources.storage import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    In each turn every node hands the smallest node it knows to its larger neighbours
    and then to its smaller ones, until only stars around the smallest nodes are left.
    Turns are written to the shared checkpoint folder; their number grows with the
    logarithm of the longest chain. Links with a null end or from a node to itself say nothing.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    edges = links.selectExpr("least(a, b) low", "greatest(a, b) high").where("low < high")

    def turn(edges: DataFrame, both: bool) -> DataFrame:
        """Links each node's neighbours to the smallest node around it: all larger ones, or itself and all smaller ones."""
        near = edges.selectExpr("high node", "low other")
        if both:
            near = near.union(edges.selectExpr("low node", "high other"))
        least = near.groupBy("node").agg(F.min("other").alias("least")).selectExpr("node", "least(node, least) least")
        moved = near.join(least, "node")
        if both:
            return moved.where("other > node").selectExpr("least low", "other high")
        return moved.selectExpr("least low", "other high").union(least.selectExpr("least low", "node high")).where("low < high")

    before, number = None, 0
    while True:
        path = f"{folder}/turn-{number}"
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, number = now, number + 1
        edges = turn(turn(edges, both=True).distinct(), both=False)
    return edges.selectExpr("high node", "low component").union(edges.selectExpr("low node", "low component").distinct())
