"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocoline.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has ``a`` and ``b``, in any direction and number. Each round gives a node
    the smallest component among its own and its neighbours', then joins whole
    components along those steps, so rounds grow with the logarithm of the longest
    path. Rounds are written to the session's shared folder.
    """
    spark = links.sparkSession
    path = work_dir(spark, "components")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
        links.select("b", "a")
    )
    edges = saved(both.distinct(), "edges")
    labels = saved(
        edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "0"
    )
    step = 0
    while True:
        step += 1
        seen = edges.join(labels.withColumnRenamed("node", "other"), "other")
        near = seen.groupBy("node").agg(F.min("component").alias("near"))
        lowered = labels.join(near, "node").select(
            "node", "component", F.least("component", "near").alias("lowest")
        )
        joined = lowered.groupBy("component").agg(F.min("lowest").alias("target"))
        # a component's own label may itself have been joined to a smaller one
        further = joined.select(F.col("component").alias("target"), F.col("target").alias("beyond"))
        targets = joined.join(further, "target", "left").select(
            "component", F.coalesce("beyond", "target").alias("target")
        )
        moved = saved(
            labels.join(targets, "component").select(
                "node", F.col("target").alias("component"), (F.col("target") < F.col("component")).alias("changed")
            ),
            str(step),
        )
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
