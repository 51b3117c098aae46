"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recline.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Each round deals every node a new random number, lets it follow the lowest
    number among itself and its neighbours, and links the followed nodes with
    each other. Whatever the ids and the shape of the graph, a round leaves at
    most about three quarters of the nodes (half of a chain), so the number of
    rounds grows with the logarithm of the largest group. Then, from the last
    round back to the first, every node learns where its own leader ended.

    Links of a node with itself and null ends count for nothing; without links
    there are no rows. Rounds are cut by written tables, which survive lost
    executors, and only the question whether links are left returns to the driver.
    """
    spark = links.sparkSession
    path = run_dir(spark, "components")

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    def linked(a: str, b: str, table: DataFrame) -> DataFrame:
        return table.where(F.col(a) != F.col(b)).select(
            F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    edges = keep(linked("a", "b", links), "edges-0")
    nothing = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(rounds))
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("to")))).alias("end")).select("end.*")
        draw = F.xxhash64("to", turn)
        lowest = ends.groupBy("node").agg(F.min(draw).alias("draw"), F.min_by("to", draw).alias("to"))
        leads = keep(lowest.select("node", F.when(F.xxhash64("node", turn) <= F.col("draw"), F.col("node"))
                                   .otherwise(F.col("to")).alias("leader")), f"leaders-{len(rounds)}")
        rounds.append(leads)
        moved = edges.join(leads.toDF("a", "a_to"), "a").join(leads.toDF("b", "b_to"), "b")
        edges = keep(linked("a_to", "b_to", moved), f"edges-{len(rounds)}")
    if not rounds:
        return nothing
    ended = rounds.pop()
    for k, leads in reversed(list(enumerate(rounds))):
        further = ended.toDF("leader", "end")
        ended = keep(leads.join(further, "leader", "left").select(
            "node", F.coalesce("end", "leader").alias("leader")), f"ends-{k}")
    lowest = ended.groupBy("leader").agg(F.min(F.least("node", "leader")).alias("component"))
    return ended.join(lowest, "leader").select("node", "component")
