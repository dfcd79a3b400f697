"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every vertex to the least vertex around it.

    With ``larger`` only neighbours above the vertex move, else those below it
    and the vertex itself.
    """
    if larger:
        around = edges.unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        around = edges
    least = around.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    joined = around.join(least, "src")
    if larger:
        moved = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = (joined.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .unionAll(least.select("src", F.col("low").alias("dst"))))
    return moved.where("src <> dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per linked vertex its component's least vertex, as ``src`` and ``dst``.

    ``edges`` has integer columns ``src`` and ``dst``.  Alternates large and
    small stars until nothing moves, which takes a number of rounds that grows
    with the logarithm of the graph.  Every round is written to the shared
    work folder.
    """
    ordered = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current, before = written(ordered.where("src <> dst").distinct(), "components"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst") % 1_000_000_007)).first()
        if state[0] == 0 or state == before:
            return current
        before = state
        current = written(_stars(_stars(current, larger=True), larger=False), "components")
