"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from cartcast import storage
from cartcast.operators.joins import salted_join
from cartcast.session import release_memory


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    The smallest node of each component has no output row. The edge count never increases, and the iteration count
    is logarithmic in the longest path length. Each iteration is staged to shared storage. The join is salted because
    the root of a very large component is a hot key.
    """
    edges = storage.stage_to_parquet(edges.select("node", "root").distinct(), "links")
    while True:
        release_memory(edges.sparkSession)
        parents = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        joined = salted_join(edges, parents, ["root"], "left", spread_by="node")
        joined = joined.select(
            "node",
            coalesce("parent", "root").alias("root"),
            isnotnull("parent").alias("moved"),
        )
        # Small-star: keep each node's edge to its smallest neighbor and reconnect its other neighbors to that one.
        joined = (
            joined.repartition("node")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        is_min_root = col("root") == col("least")
        updated_edges = joined.withColumn(
            "least", F.min("root").over(Window.partitionBy("node"))
        ).select(
            when(is_min_root, col("node")).otherwise(col("root")).alias("node"),
            col("least").alias("root"),
            (col("moved") | ~is_min_root).alias("moved"),
        )
        updated_edges = storage.stage_to_parquet(updated_edges, "links")
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges
