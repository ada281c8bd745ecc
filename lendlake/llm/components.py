"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources import storage


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new folder of the shared storage and read back, which cuts lineage."""
    folder = storage.warehouse(df.sparkSession, name, uuid.uuid4().hex)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b).

    In every round each node moves to its smallest neighbour and the edges left between the nodes' new places
    are kept, so the graph shrinks by a fixed share when node ids are hashes, as they should be here.
    """
    left, places = stored(edges.filter("a <> b").distinct(), "edges"), None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                      .select("node", F.least("node", "to").alias("component")), "moves")
        if places is None:
            places = move
        else:
            further = move.select(F.col("node").alias("component"), F.col("component").alias("to"))
            places = stored(places.join(further, "component", "left").select("node", F.coalesce("to", "component").alias("component")),
                            "places")
        to = lambda end: move.select(F.col("node").alias(end), F.col("component").alias(f"{end}_to"))
        left = stored(left.join(to("a"), "a").join(to("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                      .filter("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0) if places is None else places
